SELECT * EXCLUDE (created_at) REPLACE (lower(trim(feature_name, ' ')) AS feature_name)
FROM raw_feature_usage
WHERE usage_date IS NOT NULL
