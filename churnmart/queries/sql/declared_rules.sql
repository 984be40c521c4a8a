-- uses: declared_columns
SELECT table_name, rule, column_name
FROM declared_columns, unnest(['primary_key', 'not_null', 'max_length', 'convertible']) AS r (rule)
WHERE CASE rule
    WHEN 'primary_key' THEN position = 1 AND table_name <> 'stg_feature_usage'
    WHEN 'not_null' THEN position = 2 AND table_name <> 'stg_accounts'
    WHEN 'max_length' THEN max_length IS NOT NULL
    ELSE kind = 'boolean' OR (table_name = 'stg_support_tickets' AND kind IN ('int', 'byte'))
END
