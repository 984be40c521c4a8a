-- uses: clean_subscriptions, calendar_months
WITH monthly AS (
    SELECT
        tier AS plan_tier,
        date_key,
        (
            SELECT coalesce(sum(mrr_amount), 0)
            FROM clean_subscriptions
            WHERE plan_tier = tier AND start_date <= last_day
                AND coalesce(end_date >= last_day, true)
        ) AS actual_mrr
    FROM calendar_months, unnest(['basic', 'pro', 'enterprise']) AS tiers (tier)
)
SELECT later.*, june.actual_mrr AS baseline_mrr
FROM monthly AS later JOIN monthly AS june USING (plan_tier)
WHERE june.date_key = 20250601 AND later.date_key > 20250601
