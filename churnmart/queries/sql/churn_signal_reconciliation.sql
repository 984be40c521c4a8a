-- uses: account_outcomes
WITH signals AS (
    SELECT
        churn_flag IS TRUE AS account_flag,
        account_id IN (SELECT account_id FROM clean_subscriptions WHERE churn_flag)
            AS subscription_flag,
        churn_date IS NOT NULL AS has_churn_event,
        total_arr_amount
    FROM raw_accounts JOIN account_outcomes USING (account_id)
),
combinations AS (
    FROM
        unnest([true, false]) AS a (account_flag),
        unnest([true, false]) AS s (subscription_flag),
        unnest([true, false]) AS e (has_churn_event)
)
SELECT
    account_flag, subscription_flag, has_churn_event,
    count(total_arr_amount) AS accounts,
    coalesce(sum(total_arr_amount), 0) AS total_arr
FROM combinations NATURAL LEFT JOIN signals
GROUP BY ALL
