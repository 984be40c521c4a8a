-- uses: early_features, account_first_churn
SELECT
    feature_name,
    count(age) AS adopters,
    count(age) FILTER (churned = 1) AS churned_adopters,
    churned_adopters / adopters AS adopter_churn_rate,
    avg(churned) FILTER (age IS NULL) AS other_churn_rate,
    adopter_churn_rate / nullif(other_churn_rate, 0) AS churn_lift
FROM (
    SELECT account_id, (first_churn IS NOT NULL)::INT AS churned, feature_name
    FROM account_first_churn, (SELECT DISTINCT feature_name FROM early_features)
    WHERE signup_date IS NOT NULL
)
LEFT JOIN early_features USING (account_id, feature_name)
GROUP BY feature_name
