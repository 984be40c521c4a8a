-- uses: churn_status, churn_event_status
-- Accounts with their churn status (grain 'account') and with each of their events ('event').
WITH statuses AS (
    SELECT 'account' AS grain, * FROM raw_accounts LEFT JOIN churn_status USING (account_id)
    UNION ALL BY NAME
    SELECT 'event' AS grain, * FROM raw_accounts LEFT JOIN churn_event_status USING (account_id)
)
SELECT
    grain, account_id, churn_date, is_churned, reason_code,
    coalesce(days_since_churn, 0) AS days_since_churn,
    coalesce(total_refund_amount_usd, 0)::DECIMAL(20, 2) AS total_refund_amount_usd,
    date_diff('month', signup_date, coalesce(churn_date, '2025-12-31'))::INT
        AS account_lifespan_months,
    date_diff('month', signup_date, churn_date)::INT AS months_to_churn,
    date_diff('month', churn_date, DATE '2025-12-31')::INT AS months_since_churn,
    date_trunc('month', signup_date)::DATE AS cohort_month,
    date_diff('month', cohort_month, DATE '2025-12-31')::INT AS cohort_number,
    date_diff('month', cohort_month, churn_date)::INT AS cohort_age,
    if(account_lifespan_months IS NULL, 'Active Account', [
        'New Account (1 year or less)', 'Emerging Account (1-3 years)',
        'Established Account (3-5 years)', 'Legacy Account (5+ years)'
    ][1 + len([n FOR n IN [12, 36, 60] IF account_lifespan_months > n])])
        AS account_lifespan_category,
    if(months_to_churn IS NULL, 'Active', [
        'Early (6 months or less)', 'First Year (12 months or less)', 'Mid Churn (13-18 months)',
        'Second Year (19-24 months)', 'Late Churn (2+ years)'
    ][1 + len([n FOR n IN [6, 12, 18, 24] IF months_to_churn > n])]) AS churn_category,
    if(cohort_number IS NULL, '24+ Months', [
        '0-3 Months', '3-6 Months', '6-12 Months', '12-24 Months', '24+ Months'
    ][1 + len([n FOR n IN [3, 6, 12, 24] IF cohort_number > n])]) AS cohort_bucket
FROM statuses
