-- uses: account_risk, churn_status
SELECT
    risk_level,
    count(*) AS accounts,
    count(is_churned) AS churned_accounts,
    churned_accounts / accounts AS churn_rate,
    churned_accounts / nullif(sum(count(is_churned)) OVER (), 0) AS share_of_churn
FROM account_risk LEFT JOIN churn_status USING (account_id)
GROUP BY risk_level
