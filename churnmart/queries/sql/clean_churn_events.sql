SELECT * EXCLUDE (created_at) REPLACE (lower(trim(reason_code, ' ')) AS reason_code)
FROM raw_churn_events
WHERE churn_date IS NOT NULL
