-- uses: dim_feature, calendar_days
SELECT subscription_id, feature_key, date_key, usage_count, usage_duration_secs, error_count
FROM clean_feature_usage JOIN dim_feature USING (feature_name)
JOIN calendar_days ON day = usage_date
