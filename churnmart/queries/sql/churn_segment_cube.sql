-- uses: account_outcomes, dim_account
SELECT
    grouping(industry, country, referral_source, account_plan_tier)::INT AS rolled_up,
    industry, country, referral_source, account_plan_tier,
    count(*) AS accounts,
    count(is_churned) AS churned_accounts,
    churned_accounts / accounts AS churn_rate,
    sum(lost_arr) AS lost_arr
FROM dim_account
JOIN (SELECT account_id, is_churned, lost_arr FROM account_outcomes) USING (account_id)
GROUP BY CUBE (industry, country, referral_source, account_plan_tier)
HAVING accounts > 0
