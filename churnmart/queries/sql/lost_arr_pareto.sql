-- uses: account_outcomes
SELECT
    account_id, account_plan_tier, lost_arr,
    row_number() OVER in_order AS loss_rank,
    sum(lost_arr) OVER in_order AS cumulative_lost_arr,
    cumulative_lost_arr::DOUBLE / sum(lost_arr) OVER (PARTITION BY account_plan_tier)
        AS cumulative_share
FROM account_outcomes
WHERE lost_arr > 0
WINDOW in_order AS (PARTITION BY account_plan_tier ORDER BY lost_arr DESC, account_id)
