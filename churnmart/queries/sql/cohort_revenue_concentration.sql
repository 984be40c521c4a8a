-- uses: account_outcomes
SELECT *, lost_arr::DOUBLE / nullif(sum(lost_arr) OVER (), 0) AS lost_arr_share
FROM (
    SELECT
        cohort_bucket,
        count(*) AS accounts,
        count(is_churned) AS churned_accounts,
        sum(lost_arr) AS lost_arr,
        sum(estimated_arr_churned) AS estimated_arr_churned
    FROM account_outcomes
    GROUP BY ALL
)
