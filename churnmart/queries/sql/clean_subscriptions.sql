SELECT
    subscription_id,
    account_id,
    lower(trim(plan_tier, ' ')) AS plan_tier,
    * EXCLUDE (subscription_id, account_id, plan_tier, created_at)
        REPLACE (lower(trim(billing_frequency, ' ')) AS billing_frequency),
    (end_date IS NULL)::INT AS is_active_subscription
FROM raw_subscriptions
WHERE start_date <= coalesce(end_date, 'infinity')
