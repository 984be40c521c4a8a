-- uses: dim_account, dim_subscription, dim_feature, calendar_days, dim_reason
SELECT
    'dim_account' AS table_name, count(*) AS row_count, count(DISTINCT account_id) AS distinct_keys
FROM dim_account
UNION ALL SELECT 'dim_subscription', count(*), count(DISTINCT subscription_id) FROM dim_subscription
UNION ALL SELECT 'dim_feature', count(*), count(DISTINCT feature_key) FROM dim_feature
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key) FROM calendar_days
UNION ALL SELECT 'dim_reason', count(*), count(DISTINCT reason_key) FROM dim_reason
