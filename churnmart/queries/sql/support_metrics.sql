-- uses: clean_support_tickets
SELECT
    account_id,
    count(*) AS total_tickets,
    count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets,
    trunc(avg(closed_at::DATE - submitted_at))::BIGINT AS avg_resolution_days
FROM clean_support_tickets
GROUP BY ALL
