-- uses: clean_accounts, clean_subscriptions
SELECT account_id, account_name, country, signup_date, account_plan_tier, totals.*
FROM clean_accounts AS a, LATERAL (
    SELECT
        count(*) AS total_subscriptions,
        coalesce(sum(mrr_amount), 0)::DECIMAL(20, 2) AS total_mrr_amount,
        coalesce(sum(arr_amount), 0)::DECIMAL(20, 2) AS total_arr_amount,
        min(start_date) AS first_subscription_start_date,
        max(end_date) AS last_subscription_end_date
    FROM clean_subscriptions
    WHERE account_id = a.account_id
) AS totals
