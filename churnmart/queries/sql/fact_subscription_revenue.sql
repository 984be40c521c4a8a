-- uses: clean_subscriptions, calendar_months
SELECT
    subscription_id, account_id, date_key, mrr_amount, arr_amount, billing_frequency,
    is_active_subscription, seats, plan_tier,
    date_diff('month', start_date, first_day)::INT AS months_since_start,
    (months_since_start = 0)::INT AS is_first_month,
    lag(mrr_amount) OVER (PARTITION BY subscription_id ORDER BY date_key) AS prev_month_mrr,
    (mrr_amount - prev_month_mrr)::DECIMAL(11, 2) AS mrr_change
FROM clean_subscriptions
JOIN calendar_months ON start_date <= last_day AND coalesce(end_date, 'infinity') >= first_day
