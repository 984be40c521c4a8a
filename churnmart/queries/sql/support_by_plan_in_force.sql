-- uses: clean_support_tickets, clean_subscriptions, calendar_days
WITH planned AS (
    SELECT
        *,
        (
            SELECT plan_tier
            FROM clean_subscriptions
            WHERE account_id = t.account_id
                AND start_date <= submitted_at AND coalesce(end_date >= submitted_at, true)
            ORDER BY start_date DESC, subscription_id DESC
            LIMIT 1
        ) AS plan_tier
    FROM clean_support_tickets AS t SEMI JOIN calendar_days ON day = submitted_at
)
SELECT
    plan_tier,
    priority,
    count(*) AS tickets,
    count(*) FILTER (escalation_flag) AS escalations,
    count(*) FILTER (resolution_time_hours < 24) AS resolved_within_24h,
    quantile_disc(resolution_time_hours, 0.5) AS median_hours,
    quantile_disc(resolution_time_hours, 0.9) AS p90_hours
FROM planned
GROUP BY ALL
