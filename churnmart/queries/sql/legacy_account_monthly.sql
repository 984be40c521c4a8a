-- uses: clean_subscriptions, clean_churn_events, calendar_months
WITH monthly AS (
    SELECT
        grid.account_id, date_key, year, month,
        (count(subscription_id) > 0)::INT AS has_active_subscription,
        s.seats AS current_seats,
        s.plan_tier AS current_plan_tier,
        date_diff('month', signup_date, first_day)::INT AS account_tenure_months,
        0 AS is_new_account_month,
        (count(churn_event_id) > 0)::INT AS churned_this_month,
        count(*) AS copies
    FROM (FROM raw_accounts, calendar_months) AS grid
    LEFT JOIN clean_subscriptions AS s
        ON s.account_id = grid.account_id AND end_date IS NULL AND start_date <= last_day
    LEFT JOIN clean_churn_events AS e
        ON e.account_id = grid.account_id AND last_day(churn_date) = last_day
    GROUP BY ALL
)
SELECT monthly.* REPLACE (
    days.date_key AS date_key,
    coalesce(account_tenure_months = 0 AND days.date_key = month_key, false)::INT
        AS is_new_account_month
)
FROM monthly JOIN calendar_days AS days ON month_key = monthly.date_key
