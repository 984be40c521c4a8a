-- uses: load_accounts, load_subscriptions, load_churn_events, load_feature_usage
-- uses: load_support_tickets
WITH loaded (table_name, own_id) AS (
    SELECT 'stg_accounts', account_id FROM load_accounts
    UNION ALL SELECT 'stg_subscriptions', subscription_id FROM load_subscriptions
    UNION ALL SELECT 'stg_churn_events', churn_event_id FROM load_churn_events
    UNION ALL SELECT 'stg_feature_usage', usage_id FROM load_feature_usage
    UNION ALL SELECT 'stg_support_tickets', ticket_id FROM load_support_tickets
),
fates AS (
    SELECT
        table_name,
        CASE
            WHEN coalesce(own_id, '') = '' THEN 'dropped'
            WHEN (table_name, own_id) NOT IN (SELECT (table_name, own_id) FROM loaded)
                THEN 'rejected'
            WHEN (table_name, line) IN (
                SELECT (table_name, line) FROM rule_violations WHERE rule <> 'primary_key'
            ) THEN 'rejected'
            ELSE 'accepted'
        END AS fate
    FROM staged_cells
    WHERE position = 1
),
row_counts AS (
    SELECT table_name, count(own_id) AS row_count
    FROM (SELECT DISTINCT table_name FROM declared_columns) LEFT JOIN loaded USING (table_name)
    GROUP BY ALL
)
SELECT
    replace(table_name, 'stg_', 'raw_') AS table_name,
    count(fate) AS staged_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'accepted') - row_count AS repeated_rows,
    row_count
FROM row_counts LEFT JOIN fates USING (table_name)
GROUP BY table_name, row_count
