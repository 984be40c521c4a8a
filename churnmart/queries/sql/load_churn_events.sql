-- uses: loadable_rows
SELECT *, TIMESTAMP '2026-01-15 02:00:00' AS created_at
FROM (
    SELECT DISTINCT
        r['churn_event_id'] AS churn_event_id,
        r['account_id'] AS account_id,
        r['churn_date']::DATE AS churn_date,
        r['reason_code'] AS reason_code,
        r['refund_amount_usd']::DECIMAL(10, 2) AS refund_amount_usd,
        r['preceding_upgrade_flag']::BOOLEAN AS preceding_upgrade_flag,
        r['preceding_downgrade_flag']::BOOLEAN AS preceding_downgrade_flag,
        r['is_reactivation']::BOOLEAN AS is_reactivation,
        r['feedback_text'] AS feedback_text
    FROM loadable_rows
    WHERE table_name = 'stg_churn_events'
)
QUALIFY count(*) OVER (PARTITION BY churn_event_id) = 1
