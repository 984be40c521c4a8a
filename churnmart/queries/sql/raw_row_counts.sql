WITH names (table_name) AS (
    SELECT unnest([
        'raw_accounts', 'raw_subscriptions', 'raw_churn_events', 'raw_feature_usage',
        'raw_support_tickets'
    ])
)
SELECT
    table_name,
    CASE table_name
        WHEN 'raw_accounts' THEN (SELECT count(*) FROM raw_accounts)
        WHEN 'raw_subscriptions' THEN (SELECT count(*) FROM raw_subscriptions)
        WHEN 'raw_churn_events' THEN (SELECT count(*) FROM raw_churn_events)
        WHEN 'raw_feature_usage' THEN (SELECT count(*) FROM raw_feature_usage)
        WHEN 'raw_support_tickets' THEN (SELECT count(*) FROM raw_support_tickets)
    END AS row_count
FROM names
