-- uses: account_usage, calendar_days
WITH active_days AS (
    SELECT DISTINCT account_id, usage_date
    FROM account_usage SEMI JOIN raw_accounts USING (account_id)
),
reach AS (
    SELECT account_id, usage_date + age::INT AS day, age FROM active_days, range(30) AS ages (age)
)
SELECT
    date_key,
    count(DISTINCT account_id) FILTER (age < 1) AS active_1d,
    count(DISTINCT account_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT account_id) AS active_30d,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM calendar_days LEFT JOIN reach USING (day)
GROUP BY date_key
