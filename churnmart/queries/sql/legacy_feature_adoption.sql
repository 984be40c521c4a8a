-- uses: account_usage, calendar_days
SELECT *, coalesce(total_usage_count > 0, false)::INT AS used_feature_flag
FROM (
    SELECT
        subscription_id, account_id, date_key, year(day)::INT AS year, month(day)::INT AS month,
        feature_name,
        sum(usage_count)::BIGINT AS total_usage_count,
        sum(usage_duration_secs)::BIGINT AS total_duration_secs,
        sum(error_count)::BIGINT AS total_error_count,
        count(DISTINCT day) AS days_used
    FROM account_usage JOIN calendar_days ON day = usage_date
    SEMI JOIN raw_accounts USING (account_id)
    GROUP BY ALL
)
