-- uses: account_outcomes
SELECT
    count(*) AS accounts,
    count(is_churned) AS churned_accounts,
    churned_accounts / nullif(accounts, 0) AS churn_rate,
    1 - churn_rate AS retention_rate,
    coalesce(sum(lost_arr), 0) AS lost_arr,
    coalesce(sum(estimated_arr_churned), 0) AS estimated_arr_churned
FROM account_outcomes
