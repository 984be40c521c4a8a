-- uses: loadable_rows
SELECT *, TIMESTAMP '2026-01-15 02:00:00' AS created_at
FROM (
    SELECT DISTINCT
        r['account_id'] AS account_id,
        r['account_name'] AS account_name,
        r['industry'] AS industry,
        r['country'] AS country,
        r['signup_date']::DATE AS signup_date,
        r['referral_source'] AS referral_source,
        r['plan_tier'] AS plan_tier,
        r['seats']::INT AS seats,
        r['is_trial']::BOOLEAN AS is_trial,
        r['churn_flag']::BOOLEAN AS churn_flag
    FROM loadable_rows
    WHERE table_name = 'stg_accounts'
)
QUALIFY count(*) OVER (PARTITION BY account_id) = 1
