-- uses: account_outcomes
WITH segments AS (
    SELECT
        grouping(account_plan_tier) = 1 AS all_tiers,
        account_plan_tier,
        count(*) AS accounts,
        count(is_churned) AS churned,
        sum(total_arr_amount - lost_arr) AS retained_arr,
        greatest(avg(total_arr_amount * is_churned), 0) AS mean_lost_arr
    FROM account_outcomes
    GROUP BY ROLLUP (account_plan_tier)
    HAVING accounts > 0
),
needs AS (
    SELECT
        *,
        least(gain * accounts, churned) AS saved,
        (retained_arr + saved * mean_lost_arr) / accounts AS arr_per_account,
        if(retained_arr > 0, ceil(round(retained_arr / arr_per_account, 6)), NULL)::BIGINT AS needed
    FROM segments, unnest([0, 0.05, 0.1, 0.2]::DOUBLE[]) AS gains (gain)
)
SELECT
    all_tiers,
    account_plan_tier,
    gain AS retention_gain,
    (accounts - churned + saved) / accounts AS retention_rate,
    retained_arr,
    accounts AS accounts_acquired,
    needed AS accounts_needed,
    1 - needed / accounts AS need_reduction,
    (1000 * needed)::DECIMAL(38, 2) AS acquisition_cost,
    (1000 * (accounts - needed))::DECIMAL(38, 2) AS acquisition_cost_saved
FROM needs
