-- uses: stream_account_health, account_first_churn, calendar_months
-- The state 0 stands for churned.
WITH RECURSIVE states AS (
    SELECT
        account_id,
        if(first_churn <= last_day, 0, coalesce(health_score, 100)) AS state,
        lead(state) OVER (PARTITION BY account_id ORDER BY date_key) AS next_state
    FROM account_first_churn
    JOIN calendar_months ON signup_date <= last_day
    LEFT JOIN stream_account_health USING (account_id, date_key)
),
moves AS (
    SELECT state, next_state, count(*) AS n, sum(count(*)) OVER (PARTITION BY state) AS total
    FROM states
    WHERE state > 0 AND next_state IS NOT NULL
    GROUP BY state, next_state
),
spread (origin, total, horizon, state, chance) AS (
    SELECT DISTINCT state, total, 0, state, 1::DOUBLE FROM moves
    UNION ALL
    SELECT
        origin, spread.total, horizon + 1, coalesce(next_state, state),
        sum(chance * coalesce(n / moves.total, 1))
    FROM spread LEFT JOIN moves USING (state)
    WHERE horizon < 24
    GROUP BY ALL
)
SELECT
    origin AS health_score,
    horizon AS horizon_months,
    total::BIGINT AS observed_moves,
    sum(if(state = 0, chance, 0)) AS churn_probability
FROM spread
WHERE horizon > 0
GROUP BY ALL
