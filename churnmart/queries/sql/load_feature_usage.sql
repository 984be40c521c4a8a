-- uses: loadable_rows
SELECT
    r['usage_id'] AS usage_id,
    r['subscription_id'] AS subscription_id,
    r['usage_date']::DATE AS usage_date,
    r['feature_name'] AS feature_name,
    r['usage_count']::INT AS usage_count,
    r['usage_duration_secs']::INT AS usage_duration_secs,
    r['error_count']::SMALLINT AS error_count,
    r['is_beta_feature']::BOOLEAN AS is_beta_feature,
    TIMESTAMP '2026-01-15 02:00:00' AS created_at
FROM loadable_rows
WHERE table_name = 'stg_feature_usage'
