-- uses: declared_columns
-- One row per staged value. `value` is the text that the load keeps, or null if it is unreadable.
WITH cells AS (
    SELECT 'stg_accounts' AS table_name, *
    FROM (SELECT row_number() OVER () AS line, * FROM stg_accounts)
    UNPIVOT INCLUDE NULLS (staged FOR column_name IN (COLUMNS(* EXCLUDE line)))
    UNION ALL
    SELECT 'stg_subscriptions', *
    FROM (SELECT row_number() OVER () AS line, * FROM stg_subscriptions)
    UNPIVOT INCLUDE NULLS (staged FOR column_name IN (COLUMNS(* EXCLUDE line)))
    UNION ALL
    SELECT 'stg_churn_events', *
    FROM (SELECT row_number() OVER () AS line, * FROM stg_churn_events)
    UNPIVOT INCLUDE NULLS (staged FOR column_name IN (COLUMNS(* EXCLUDE line)))
    UNION ALL
    SELECT 'stg_feature_usage', *
    FROM (SELECT row_number() OVER () AS line, * FROM stg_feature_usage)
    UNPIVOT INCLUDE NULLS (staged FOR column_name IN (COLUMNS(* EXCLUDE line)))
    UNION ALL
    SELECT 'stg_support_tickets', *
    FROM (SELECT row_number() OVER () AS line, * FROM stg_support_tickets)
    UNPIVOT INCLUDE NULLS (staged FOR column_name IN (COLUMNS(* EXCLUDE line)))
),
checked AS (
    SELECT
        *,
        trim(staged, ' ') AS trimmed,
        try_cast(regexp_extract(trimmed, '^[+-]?[0-9]+$') AS INT) AS whole_number,
        try_cast(trimmed AS TIMESTAMP) AS moment,
        CASE kind
            WHEN 'text' THEN true
            WHEN 'boolean' THEN lower(trimmed) IN ('true', 'false', '1', '0')
            WHEN 'int' THEN whole_number IS NOT NULL
            WHEN 'byte' THEN whole_number BETWEEN 0 AND 255
            WHEN 'amount' THEN
                regexp_full_match(trimmed, '[+-]?[0-9]*\.?[0-9]*')
                    AND regexp_matches(trimmed, '[0-9]')
                AND abs(try_cast(trimmed AS DECIMAL(38, 2))) < 100000000
            WHEN 'moment' THEN
                length(trimmed) IN (10, 19) AND trimmed >= '0001'
                AND starts_with(strftime(moment, '%Y-%m-%d %H:%M:%S'), trimmed)
        END AS is_readable
    FROM cells JOIN declared_columns USING (table_name, column_name)
)
SELECT
    *,
    CASE
        WHEN column_name = 'country' THEN left(trimmed, 2)
        WHEN column_name = 'feedback_text' THEN coalesce(trimmed, 'None')
        WHEN is_readable THEN trimmed
    END AS value,
    trimmed <> '' AND value IS NULL AS is_unreadable,
    max(trimmed) FILTER (position = 1) OVER (PARTITION BY table_name, line) AS own_id
FROM checked
