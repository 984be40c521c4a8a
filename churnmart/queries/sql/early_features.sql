-- uses: account_usage
SELECT account_id, feature_name, min(usage_date) AS first_day, min(usage_date - signup_date) AS age
FROM account_usage JOIN raw_accounts USING (account_id)
WHERE feature_name IS NOT NULL AND usage_date - signup_date <= 30
GROUP BY ALL
