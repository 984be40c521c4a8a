-- uses: load_feature_usage
SELECT * EXCLUDE (created_at) FROM load_feature_usage
EXCEPT
SELECT * EXCLUDE (created_at) FROM raw_feature_usage
