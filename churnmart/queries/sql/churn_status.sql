-- uses: churn_event_status
SELECT
    account_id,
    max(COLUMNS(['churn_date', 'is_churned', 'days_since_churn', 'reason_code'])),
    sum(refund_amount_usd)::DECIMAL(20, 2) AS total_refund_amount_usd
FROM churn_event_status
GROUP BY ALL
