-- uses: fact_support_interactions
WITH weeks AS (
    SELECT
        *,
        year(day)::INT AS year,
        count(*) FILTER (isodow(day) = 7 OR dayofyear(day) = 1)
            OVER (PARTITION BY year(day) ORDER BY day)::INT AS week
    FROM calendar_days
)
SELECT
    year,
    week,
    min(day) AS first_day,
    count(DISTINCT day) AS days,
    count(ticket_id) AS tickets,
    count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets,
    count(*) FILTER (is_weekend = 1) AS weekend_tickets,
    count(*) FILTER (escalation_flag) AS escalations,
    count(*) FILTER (resolved_within_24h = 1) AS resolved_within_24h
FROM weeks LEFT JOIN fact_support_interactions USING (date_key)
GROUP BY ALL
