-- uses: raw_row_counts, clean_accounts, clean_subscriptions, clean_churn_events
-- uses: clean_feature_usage, clean_support_tickets
WITH kept (entity, clean_rows) AS (
    SELECT 'accounts', count(*) FROM clean_accounts
    UNION ALL SELECT 'subscriptions', count(*) FROM clean_subscriptions
    UNION ALL SELECT 'churn_events', count(*) FROM clean_churn_events
    UNION ALL SELECT 'feature_usage', count(*) FROM clean_feature_usage
    UNION ALL SELECT 'support_tickets', count(*) FROM clean_support_tickets
)
SELECT
    'clean_' || entity AS table_name,
    row_count AS raw_rows,
    clean_rows,
    row_count - clean_rows AS dropped_rows
FROM kept JOIN raw_row_counts AS r ON r.table_name = 'raw_' || entity
