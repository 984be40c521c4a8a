-- uses: clean_subscriptions
SELECT
    subscription_id, account_id, plan_tier, billing_frequency, seats, start_date, end_date,
    is_active_subscription
FROM clean_subscriptions
