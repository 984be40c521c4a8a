-- uses: clean_subscriptions, clean_churn_events, clean_feature_usage, clean_support_tickets
WITH of_accounts (entity, parent) AS (
    SELECT 'subscriptions', account_id FROM clean_subscriptions
    UNION ALL SELECT 'churn_events', account_id FROM clean_churn_events
    UNION ALL SELECT 'support_tickets', account_id FROM clean_support_tickets
),
children AS (
    SELECT *, parent NOT IN (SELECT account_id FROM raw_accounts) AS is_orphan FROM of_accounts
    UNION ALL
    SELECT
        'feature_usage',
        subscription_id,
        subscription_id NOT IN (SELECT subscription_id FROM clean_subscriptions)
    FROM clean_feature_usage
)
SELECT
    entity,
    count(parent) AS clean_rows,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT parent) FILTER (is_orphan) AS missing_parents,
    orphan_rows / nullif(clean_rows, 0) AS orphan_share
FROM unnest(['subscriptions', 'churn_events', 'feature_usage', 'support_tickets']) AS e (entity)
LEFT JOIN children USING (entity)
GROUP BY entity
