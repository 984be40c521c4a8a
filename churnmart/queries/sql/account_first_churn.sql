-- uses: clean_accounts
SELECT
    *,
    (SELECT min(churn_date) FROM raw_churn_events WHERE account_id = a.account_id) AS first_churn
FROM clean_accounts AS a
