-- uses: account_outcomes
SELECT
    if(months_to_churn <= 12, 'early', 'late') AS stage,
    reason_code,
    count(*) AS churned_accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY stage) AS stage_share,
    dense_rank() OVER (PARTITION BY stage ORDER BY count(*) DESC)::INT AS reason_rank
FROM account_outcomes
WHERE months_to_churn IS NOT NULL
GROUP BY stage, reason_code
