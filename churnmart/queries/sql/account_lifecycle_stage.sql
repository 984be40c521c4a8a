-- uses: account_events
SELECT
    account_id, account_lifespan_months, account_lifespan_category, months_to_churn, churn_category
FROM account_events
WHERE grain = 'account'
