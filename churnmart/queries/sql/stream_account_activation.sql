-- uses: early_features
SELECT
    account_id,
    count(*) AS feature_usage_first_30d,
    min(first_day) AS first_use_date,
    list(first_day ORDER BY first_day)[5] AS activation_date,
    (count(*) >= 5)::INT AS active_user
FROM early_features
GROUP BY ALL
