-- uses: build_facts, legacy_dim_reason, legacy_subscription_revenue, legacy_feature_usage
-- uses: legacy_account_monthly, legacy_feature_adoption, legacy_customer_360_subscription
WITH event_fan_outs AS (
    SELECT
        (SELECT count(*) FROM clean_churn_events WHERE reason_code = e.reason_code) AS same_reason,
        (
            SELECT count(*)
            FROM clean_subscriptions
            WHERE account_id = e.account_id
                AND start_date <= churn_date AND coalesce(end_date >= churn_date, true)
        ) AS covering
    FROM clean_churn_events AS e SEMI JOIN calendar_days ON day = churn_date
),
literal (table_name, n) AS (
    SELECT 'dim_reason', count(*) FROM legacy_dim_reason
    UNION ALL SELECT 'fact_subscription_revenue', count(*) FROM legacy_subscription_revenue
    UNION ALL
    SELECT 'fact_churn_events', sum(greatest(same_reason, 1) * greatest(covering * covering, 1))
    FROM event_fan_outs
    UNION ALL SELECT 'fact_feature_usage', count(*) FROM legacy_feature_usage
    UNION ALL SELECT 'fact_account_monthly', sum(copies) FROM legacy_account_monthly
    UNION ALL SELECT 'fact_feature_adoption', count(*) FROM legacy_feature_adoption
    UNION ALL SELECT 'fact_customer_health', 1096 * count(*) FROM raw_accounts
    UNION ALL SELECT 'customer_360_subscription', sum(copies) FROM legacy_customer_360_subscription
),
declared (table_name, n) AS (
    SELECT table_name, sum(row_count) FROM build_facts GROUP BY ALL
    UNION ALL SELECT 'dim_reason', count(*) FROM dim_reason
    UNION ALL SELECT 'customer_360_subscription', count(*) FROM customer_360_subscription
)
SELECT
    table_name,
    coalesce(declared.n, 0)::BIGINT AS declared_rows,
    coalesce(literal.n, 0)::DECIMAL(38, 0) AS literal_rows
FROM literal LEFT JOIN declared USING (table_name)
