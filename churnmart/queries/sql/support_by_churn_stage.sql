-- uses: account_outcomes, support_metrics
SELECT
    churn_category,
    count(*) AS accounts,
    count(total_tickets) AS accounts_with_tickets,
    avg(coalesce(avg_resolution_days, 0)) FILTER (total_tickets > 0) AS mean_resolution_days,
    coalesce(sum(high_priority_tickets), 0)::BIGINT AS high_priority_tickets,
    count(is_churned) AS churned_accounts,
    count(*) FILTER (reason_code = 'support') / nullif(churned_accounts, 0) AS support_churn_share
FROM account_outcomes LEFT JOIN support_metrics USING (account_id)
GROUP BY churn_category
