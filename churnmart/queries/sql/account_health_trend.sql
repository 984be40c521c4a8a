-- uses: fact_customer_health, fact_subscription_revenue
SELECT *, mrr::DOUBLE / nullif(sum(mrr) OVER (PARTITION BY date_key), 0) AS mrr_share
FROM (
    SELECT
        date_key,
        health_score,
        count(DISTINCT account_id) AS accounts,
        coalesce(sum(mrr_amount), 0) AS mrr
    FROM fact_customer_health JOIN fact_subscription_revenue USING (account_id, date_key)
    GROUP BY ALL
)
