-- uses: clean_support_tickets, clean_churn_events
SELECT
    churn_event_id, ticket_id, account_id, churn_date, reason_code, priority,
    (churn_date - submitted_at)::INT AS days_before
FROM clean_churn_events JOIN clean_support_tickets USING (account_id)
WHERE priority IN ('high', 'urgent') AND days_before BETWEEN 0 AND 30
