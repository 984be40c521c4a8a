-- uses: loadable_rows
SELECT *, TIMESTAMP '2026-01-15 02:00:00' AS created_at
FROM (
    SELECT DISTINCT
        r['ticket_id'] AS ticket_id,
        r['account_id'] AS account_id,
        r['submitted_at']::DATE AS submitted_at,
        r['closed_at']::TIMESTAMP AS closed_at,
        r['resolution_time_hours']::INT AS resolution_time_hours,
        r['priority'] AS priority,
        r['first_response_time_minutes']::INT AS first_response_time_minutes,
        r['satisfaction_score']::SMALLINT AS satisfaction_score,
        r['escalation_flag']::BOOLEAN AS escalation_flag
    FROM loadable_rows
    WHERE table_name = 'stg_support_tickets'
)
QUALIFY count(*) OVER (PARTITION BY ticket_id) = 1
