-- uses: clean_support_tickets
SELECT
    account_id, rule, risk_points,
    list(submitted_at ORDER BY submitted_at)[threshold] AS alert_date,
    count(*) AS tickets
FROM clean_support_tickets
JOIN (VALUES ('high_priority', 30, 3), ('ticket_volume', 20, 11))
    AS r (rule, risk_points, threshold)
    ON rule = 'ticket_volume' OR priority IN ('high', 'urgent')
GROUP BY account_id, rule, risk_points, threshold
HAVING tickets >= threshold
