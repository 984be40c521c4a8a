-- uses: clean_support_tickets, calendar_days
SELECT
    account_id,
    month_key AS date_key,
    count(*) AS support_ticket_count,
    count(*) FILTER (escalation_flag) AS escalation_count,
    (coalesce(sum(resolution_time_hours), 0) // count(*))::BIGINT AS avg_resolution_time_hours,
    (coalesce(sum(satisfaction_score), 0) // count(*))::BIGINT AS avg_satisfaction_score,
    (20 * least(greatest(avg_satisfaction_score, 1), 4))::INT AS health_score
FROM clean_support_tickets
JOIN calendar_days ON day = submitted_at
SEMI JOIN raw_accounts USING (account_id)
GROUP BY account_id, month_key
