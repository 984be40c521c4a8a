-- uses: retention_impact
WITH rates AS (
    SELECT
        account_id,
        lost_arr,
        if(cohort_bucket IN ('12-24 Months', '24+ Months'), 0.10, 0) AS mature,
        if(months_to_churn > 12 AND reason_code = 'support', 0.20, 0) AS late_support,
        if(account_plan_tier = 'basic', 0.05, 0) AS basic
    FROM account_outcomes
    WHERE is_churned = 1
),
combined AS (
    SELECT
        estimate,
        count(account_id) AS churned_accounts,
        count(*) FILTER (mature + late_support + basic > 0) AS overlapping_accounts,
        coalesce(sum(lost_arr), 0) AS lost_arr,
        coalesce(sum(lost_arr * greatest(general, mature, late_support, basic)), 0) AS recovered
    FROM (VALUES ('low', 0.05), ('high', 0.10)) AS estimates (estimate, general)
    LEFT JOIN rates ON true
    GROUP BY ALL
),
summed AS (
    SELECT estimate, sum(recovered_arr) AS summed_recovered_arr
    FROM combined JOIN retention_impact
        ON scenario NOT LIKE 'all_segments%' OR scenario = 'all_segments_' || estimate
    GROUP BY ALL
)
SELECT
    * EXCLUDE (recovered),
    round(recovered, 2)::DECIMAL(38, 2) AS combined_recovered_arr,
    summed_recovered_arr - combined_recovered_arr AS double_counted_arr
FROM combined JOIN summed USING (estimate)
