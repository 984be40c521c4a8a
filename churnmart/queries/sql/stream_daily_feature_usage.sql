SELECT
    usage_date,
    lower(trim(feature_name, ' ')) AS feature_name,
    count(*) AS usage_rows,
    sum(usage_count)::BIGINT AS total_usage_count,
    sum(usage_duration_secs)::BIGINT AS total_duration_secs,
    sum(error_count)::BIGINT AS total_error_count
FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM raw_feature_usage WHERE usage_date IS NOT NULL)
GROUP BY 1, 2
