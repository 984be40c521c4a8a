-- uses: clean_subscriptions
-- Every month end up to 2025 on which an account had MRR.
SELECT account_id, last_day(month) AS month_end, sum(mrr_amount) AS mrr
FROM
    clean_subscriptions,
    range(date_trunc('month', start_date), least(end_date, '2025-12-31'), INTERVAL 1 MONTH)
        AS m (month)
WHERE mrr_amount > 0 AND coalesce(end_date >= last_day(month), true)
GROUP BY ALL
