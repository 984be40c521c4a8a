-- uses: account_events, account_revenue
SELECT
    *,
    coalesce(total_mrr_amount * months_since_churn, 0)::DECIMAL(31, 2) AS estimated_mrr_churned,
    coalesce(total_arr_amount * months_since_churn, 0)::DECIMAL(31, 2) AS estimated_arr_churned,
    coalesce(total_arr_amount * is_churned, 0)::DECIMAL(20, 2) AS lost_arr
FROM account_revenue JOIN account_events USING (account_id)
WHERE grain = 'account'
