-- uses: clean_churn_events
SELECT
    churn_event_id, account_id, churn_date,
    1 AS is_churned,
    (DATE '2025-12-31' - churn_date)::INT AS days_since_churn,
    reason_code, refund_amount_usd
FROM clean_churn_events
