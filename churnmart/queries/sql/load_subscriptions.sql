-- uses: loadable_rows
SELECT *, TIMESTAMP '2026-01-15 02:00:00' AS created_at
FROM (
    SELECT DISTINCT
        r['subscription_id'] AS subscription_id,
        r['account_id'] AS account_id,
        r['start_date']::DATE AS start_date,
        r['end_date']::DATE AS end_date,
        r['plan_tier'] AS plan_tier,
        r['seats']::INT AS seats,
        r['mrr_amount']::DECIMAL(10, 2) AS mrr_amount,
        r['arr_amount']::DECIMAL(10, 2) AS arr_amount,
        r['is_trial']::BOOLEAN AS is_trial,
        r['upgrade_flag']::BOOLEAN AS upgrade_flag,
        r['downgrade_flag']::BOOLEAN AS downgrade_flag,
        r['churn_flag']::BOOLEAN AS churn_flag,
        r['billing_frequency'] AS billing_frequency,
        r['auto_renew_flag']::BOOLEAN AS auto_renew_flag
    FROM loadable_rows
    WHERE table_name = 'stg_subscriptions'
)
QUALIFY count(*) OVER (PARTITION BY subscription_id) = 1
