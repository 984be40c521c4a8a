-- uses: early_features
SELECT
    account_id,
    count(*) FILTER (age <= 14) AS feature_usage_first_14d,
    count(age) AS feature_usage_first_30d,
    (feature_usage_first_14d > 0)::INT AS features_used_in_first_14d,
    (feature_usage_first_30d > 0)::INT AS features_used_in_first_30d,
    (feature_usage_first_30d >= 5)::INT AS active_user
FROM raw_accounts LEFT JOIN early_features USING (account_id)
GROUP BY account_id
