-- uses: account_outcomes
SELECT *, round(lost_arr * recovery_rate, 2)::DECIMAL(38, 2) AS recovered_arr
FROM (
    SELECT
        scenario,
        recovery_rate::DECIMAL(3, 2) AS recovery_rate,
        count(account_id) AS churned_accounts,
        coalesce(sum(lost_arr), 0) AS lost_arr
    FROM (
        VALUES
            ('mature_cohorts', 0.10), ('late_support_churn', 0.20), ('all_segments_low', 0.05),
            ('all_segments_high', 0.10), ('basic_tier', 0.05)
    ) AS scenarios (scenario, recovery_rate)
    LEFT JOIN account_outcomes ON is_churned = 1 AND CASE scenario
        WHEN 'mature_cohorts' THEN cohort_bucket IN ('12-24 Months', '24+ Months')
        WHEN 'late_support_churn' THEN months_to_churn > 12 AND reason_code = 'support'
        WHEN 'basic_tier' THEN account_plan_tier = 'basic'
        ELSE true
    END
    GROUP BY ALL
)
