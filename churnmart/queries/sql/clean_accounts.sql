SELECT * RENAME (plan_tier AS account_plan_tier, churn_flag AS raw_churn_flag)
FROM (
    SELECT * EXCLUDE (created_at)
        REPLACE (lower(trim(industry, ' ')) AS industry, lower(trim(plan_tier, ' ')) AS plan_tier)
    FROM raw_accounts
)
