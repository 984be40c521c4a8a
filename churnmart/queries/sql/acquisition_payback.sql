-- uses: fact_subscription_revenue
WITH signups AS (
    SELECT account_id, lower(trim(referral_source, ' ')) AS source, first_day AS cohort_month
    FROM raw_accounts JOIN calendar_months ON signup_date BETWEEN first_day AND last_day
),
cohorts AS (
    SELECT
        source,
        cohort_month,
        count(account_id) AS new_accounts,
        coalesce(sum(amount_usd), 0) AS spend_usd
    FROM (
        FROM signups
        UNION ALL BY NAME
        SELECT lower(trim(referral_source, ' ')) AS source, first_day AS cohort_month, amount_usd
        FROM acquisition_spend JOIN calendar_months ON spend_date BETWEEN first_day AND last_day
    )
    GROUP BY ALL
),
earned AS (
    SELECT
        source,
        cohort_month,
        date_diff('month', cohort_month, first_day) AS age,
        sum(mrr_amount) AS revenue,
        sum(sum(mrr_amount)) OVER (PARTITION BY source, cohort_month ORDER BY first_day) AS so_far
    FROM signups
    JOIN fact_subscription_revenue USING (account_id)
    JOIN calendar_months USING (date_key)
    WHERE first_day >= cohort_month
    GROUP BY source, cohort_month, first_day
)
SELECT
    c.source AS referral_source,
    c.cohort_month,
    new_accounts,
    spend_usd,
    spend_usd::DOUBLE / nullif(new_accounts, 0) AS cost_per_account,
    coalesce(sum(revenue), 0) AS revenue_to_date,
    (min(age) FILTER (so_far >= spend_usd AND spend_usd > 0))::INT AS payback_months
FROM cohorts AS c
LEFT JOIN earned AS e ON c.source IS NOT DISTINCT FROM e.source AND c.cohort_month = e.cohort_month
GROUP BY ALL
