-- uses: clean_churn_events
SELECT row_number() OVER (ORDER BY reason_code)::INT AS reason_key, reason_code
FROM (SELECT DISTINCT reason_code FROM clean_churn_events WHERE reason_code IS NOT NULL)
