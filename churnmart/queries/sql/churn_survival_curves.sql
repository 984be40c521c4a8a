-- uses: account_first_churn
WITH lives AS (
    SELECT
        account_plan_tier,
        coalesce(first_churn <= '2025-12-31', false) AS has_churned,
        greatest(date_diff('month', signup_date, if(has_churned, first_churn, '2025-12-31')), 0)
            AS months
    FROM account_first_churn
    WHERE signup_date <= '2025-12-31'
),
steps AS (
    SELECT
        step.account_plan_tier,
        step.months::INT AS duration_months,
        count(*) AS at_risk,
        count(*) FILTER (lives.months = step.months AND has_churned) AS churned,
        count(*) FILTER (lives.months = step.months AND NOT has_churned) AS censored
    FROM (SELECT DISTINCT account_plan_tier, months FROM lives) AS step
    JOIN lives
        ON lives.account_plan_tier IS NOT DISTINCT FROM step.account_plan_tier
        AND lives.months >= step.months
    GROUP BY ALL
)
SELECT
    *,
    product(1 - churned / at_risk)
        OVER (PARTITION BY account_plan_tier ORDER BY duration_months) AS survival
FROM steps
