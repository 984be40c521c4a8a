-- uses: account_first_churn, clean_subscriptions
SELECT
    *,
    arr::DOUBLE / nullif(sum(arr) OVER (PARTITION BY account_plan_tier, is_churned), 0) AS arr_share
FROM (
    SELECT
        account_plan_tier,
        first_churn IS NOT NULL AS is_churned,
        plan_tier,
        count(DISTINCT account_id) AS accounts,
        count(*) AS subscriptions,
        coalesce(sum(s.seats), 0)::BIGINT AS seats,
        coalesce(sum(arr_amount), 0) AS arr
    FROM account_first_churn JOIN clean_subscriptions AS s USING (account_id)
    GROUP BY ALL
)
