-- uses: account_events
SELECT account_id, cohort_month, cohort_number, cohort_bucket, cohort_age
FROM account_events
WHERE grain = 'account'
