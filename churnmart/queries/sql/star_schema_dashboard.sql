-- uses: dim_account, dim_subscription, build_facts
WITH revenue AS (
    SELECT account_id, date_key // 100 AS period, sum(mrr_amount) AS mrr
    FROM fact_subscription_revenue
    GROUP BY ALL
),
churn AS (
    SELECT
        account_id,
        date_key // 100 AS period,
        sum(refund_amount_usd) AS refunds,
        count(*) FILTER (reason_code = 'support') AS over_support
    FROM fact_churn_events
    GROUP BY ALL
),
support AS (
    SELECT
        account_id,
        date_key // 100 AS period,
        count(*) AS opened,
        sum(resolved_within_24h) AS fast
    FROM fact_support_interactions
    GROUP BY ALL
),
uses AS (
    SELECT
        account_id,
        date_key // 100 AS period,
        sum(usage_count) AS actions,
        sum(usage_count) FILTER (is_beta_feature) AS beta_actions
    FROM fact_feature_usage JOIN dim_subscription USING (subscription_id)
    GROUP BY ALL
),
adoption AS (
    SELECT account_id, date_key // 100 AS period, max(used_feature_flag) AS is_using
    FROM fact_feature_adoption
    GROUP BY ALL
)
SELECT
    period AS month_year_sort,
    account_plan_tier,
    industry,
    sum(has_active_subscription)::BIGINT AS active_accounts,
    sum(churned_this_month)::BIGINT AS churned_accounts,
    coalesce(sum(mrr), 0) AS total_mrr,
    coalesce(sum(refunds), 0) AS refunds_usd,
    coalesce(sum(over_support), 0)::BIGINT AS support_churn_events,
    coalesce(sum(opened), 0)::BIGINT AS tickets,
    coalesce(sum(fast), 0)::BIGINT AS resolved_within_24h,
    coalesce(sum(actions), 0)::BIGINT AS usage_count,
    coalesce(sum(beta_actions), 0)::BIGINT AS beta_usage_count,
    count(*) FILTER (is_using = 1) AS using_accounts,
    avg(health_score) FILTER (has_active_subscription = 1) AS mean_health_score
FROM (SELECT *, date_key // 100 AS period FROM fact_account_monthly)
JOIN fact_customer_health USING (account_id, date_key)
JOIN dim_account USING (account_id)
LEFT JOIN revenue USING (account_id, period)
LEFT JOIN churn USING (account_id, period)
LEFT JOIN support USING (account_id, period)
LEFT JOIN uses USING (account_id, period)
LEFT JOIN adoption USING (account_id, period)
GROUP BY ALL
