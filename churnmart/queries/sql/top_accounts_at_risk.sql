-- uses: account_first_churn, account_risk
SELECT
    account_id,
    account_plan_tier,
    row_number() OVER (
        PARTITION BY account_plan_tier ORDER BY risk_score DESC, open_mrr DESC, account_id
    )::INT AS priority_rank,
    risk_score, risk_level, open_mrr
FROM account_first_churn
JOIN account_risk USING (account_id)
JOIN (
    SELECT account_id, coalesce(sum(mrr_amount), 0)::DECIMAL(20, 2) AS open_mrr
    FROM clean_subscriptions
    WHERE end_date IS NULL
    GROUP BY ALL
) USING (account_id)
WHERE first_churn IS NULL
QUALIFY priority_rank <= 100
