-- uses: account_outcomes
SELECT account_id, months_since_churn, estimated_mrr_churned, estimated_arr_churned
FROM account_outcomes
