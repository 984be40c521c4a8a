-- uses: fact_subscription_revenue
SELECT * FROM fact_subscription_revenue WHERE months_since_start = 0
