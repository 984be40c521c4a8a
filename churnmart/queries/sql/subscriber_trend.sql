-- uses: fact_account_monthly, fact_subscription_revenue
SELECT
    date_key,
    count(*) FILTER (has_active_subscription = 1) AS active_accounts,
    count(*) FILTER (is_new_account_month = 1) AS new_accounts,
    count(*) FILTER (churned_this_month = 1) AS churned_accounts,
    coalesce(any_value(mrr), 0) AS total_mrr
FROM calendar_months
LEFT JOIN fact_account_monthly USING (date_key)
LEFT JOIN (
    SELECT date_key, sum(mrr_amount) AS mrr FROM fact_subscription_revenue GROUP BY ALL
) USING (date_key)
GROUP BY ALL
