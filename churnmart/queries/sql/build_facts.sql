-- uses: fact_churn_events, fact_feature_usage, fact_support_interactions, fact_account_monthly
-- uses: fact_feature_adoption, fact_customer_health
SELECT table_name, date_key // 100 AS month_year_sort, count(*) AS row_count
FROM (
    SELECT 'fact_subscription_revenue' AS table_name, date_key FROM fact_subscription_revenue
    UNION ALL SELECT 'fact_churn_events', date_key FROM fact_churn_events
    UNION ALL SELECT 'fact_feature_usage', date_key FROM fact_feature_usage
    UNION ALL SELECT 'fact_support_interactions', date_key FROM fact_support_interactions
    UNION ALL SELECT 'fact_account_monthly', date_key FROM fact_account_monthly
    UNION ALL SELECT 'fact_feature_adoption', date_key FROM fact_feature_adoption
    UNION ALL SELECT 'fact_customer_health', date_key FROM fact_customer_health
)
GROUP BY ALL
