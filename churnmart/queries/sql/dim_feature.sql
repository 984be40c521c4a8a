-- uses: clean_feature_usage
SELECT (row_number() OVER in_order)::INT AS feature_key, *
FROM (SELECT DISTINCT feature_name, is_beta_feature FROM clean_feature_usage)
WINDOW in_order AS (ORDER BY feature_name NULLS FIRST, is_beta_feature NULLS FIRST)
