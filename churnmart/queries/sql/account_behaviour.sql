-- uses: early_adoption, support_metrics
SELECT
    account_id, feature_usage_first_14d, feature_usage_first_30d,
    coalesce(COLUMNS(support_metrics.* EXCLUDE account_id), 0),
    features_used_in_first_14d, features_used_in_first_30d, active_user
FROM early_adoption LEFT JOIN support_metrics USING (account_id)
