-- uses: fact_customer_health
WITH by_wrong_id AS (
    SELECT
        subscription_id AS account_id,
        strftime(usage_date, '%Y%m01')::INT AS date_key,
        sum(usage_count) // count(*) AS actions,
        sum(error_count) // count(*) AS errors,
        count(DISTINCT feature_name) AS features,
        count(*) AS usage_rows
    FROM clean_feature_usage
    GROUP BY ALL
)
SELECT monthly.* REPLACE (
    days.date_key AS date_key,
    support_ticket_count * coalesce(usage_rows, 1) AS support_ticket_count,
    escalation_count * coalesce(usage_rows, 1) AS escalation_count,
    coalesce(actions, 0)::BIGINT AS avg_daily_usage,
    coalesce(errors, 0)::BIGINT AS avg_daily_errors,
    coalesce(features, 0) AS unique_features_used
)
FROM fact_customer_health AS monthly
LEFT JOIN by_wrong_id USING (account_id, date_key)
JOIN calendar_days AS days ON month_key = monthly.date_key
