-- uses: account_outcomes
SELECT
    account_plan_tier,
    count(*) AS accounts,
    count(is_churned) AS churned_accounts,
    churned_accounts / accounts AS churn_rate,
    1 - churn_rate AS retention_rate,
    sum(lost_arr) AS lost_arr,
    sum(estimated_arr_churned) AS estimated_arr_churned
FROM account_outcomes
GROUP BY account_plan_tier
