-- uses: late_usage, clean_subscriptions, calendar_days
SELECT
    account_id,
    month_key AS date_key,
    lower(trim(feature_name, ' ')) AS feature_name,
    sum(usage_count)::BIGINT AS total_usage_count,
    sum(usage_duration_secs)::BIGINT AS total_duration_secs,
    sum(error_count)::BIGINT AS total_error_count,
    count(DISTINCT day) AS days_used,
    coalesce(total_usage_count > 0, false)::INT AS used_feature_flag,
    count(is_late) AS late_rows,
    late_rows = count(*) AS is_new
FROM (SELECT *, true AS is_late FROM late_usage UNION ALL BY NAME FROM raw_feature_usage)
JOIN calendar_days ON day = usage_date
JOIN clean_subscriptions USING (subscription_id)
SEMI JOIN raw_accounts USING (account_id)
GROUP BY 1, 2, 3
HAVING late_rows > 0
