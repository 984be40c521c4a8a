-- uses: load_feature_usage
SELECT * EXCLUDE (created_at) REPLACE (lower(feature_name) AS feature_name)
FROM load_feature_usage
WHERE usage_date IS NOT NULL
