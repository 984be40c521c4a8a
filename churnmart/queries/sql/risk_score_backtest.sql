-- uses: account_first_churn, account_usage, clean_support_tickets, calendar_months, risk_levels
WITH scored AS (
    SELECT
        last_day AS cutoff_date,
        coalesce(first_churn - last_day <= 90, false) AS churned,
        if(EXISTS (
            FROM account_usage
            WHERE account_id = a.account_id AND feature_name IS NOT NULL
                AND usage_date <= least(signup_date + 30, last_day) AND start_date <= last_day
        ), 0, 50) + (
            SELECT
                if(count(*) FILTER (priority IN ('high', 'urgent')) >= 3, 30, 0)
                + if(count(*) > 10, 20, 0)
            FROM clean_support_tickets
            WHERE account_id = a.account_id AND submitted_at <= last_day
        ) AS risk_score
    FROM calendar_months
    JOIN account_first_churn AS a
        ON signup_date + 30 <= last_day AND coalesce(first_churn > last_day, true)
    WHERE month % 3 = 0 AND last_day <= '2025-09-30'
)
SELECT
    cutoff_date,
    risk_level,
    count(*) AS accounts,
    count(*) FILTER (churned) AS churned_accounts,
    churned_accounts / accounts AS churn_rate,
    churn_rate / nullif(base_rate, 0) AS lift
FROM (SELECT *, avg(churned::INT) OVER (PARTITION BY cutoff_date) AS base_rate FROM scored)
JOIN risk_levels USING (risk_score)
GROUP BY cutoff_date, risk_level, base_rate
