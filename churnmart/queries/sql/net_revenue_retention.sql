-- uses: month_end_mrr, calendar_months, clean_accounts
SELECT
    date_key,
    account_plan_tier,
    count(*) AS base_accounts,
    sum(base.mrr) AS base_mrr,
    coalesce(sum(now.mrr), 0) AS current_mrr,
    current_mrr::DOUBLE / base_mrr AS net_retention,
    sum(least(base.mrr, coalesce(now.mrr, 0)))::DOUBLE / base_mrr AS gross_retention
FROM calendar_months
JOIN month_end_mrr AS base ON base.month_end = last_day(first_day - INTERVAL 1 YEAR)
JOIN clean_accounts USING (account_id)
LEFT JOIN month_end_mrr AS now ON now.account_id = base.account_id AND now.month_end = last_day
WHERE year > 2023
GROUP BY date_key, account_plan_tier
