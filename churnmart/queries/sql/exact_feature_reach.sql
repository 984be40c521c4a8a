-- uses: account_usage, calendar_days
SELECT
    feature_name,
    period_kind,
    date_trunc(period_kind, usage_date)::DATE AS period_start,
    count(DISTINCT account_id) AS accounts
FROM
    account_usage SEMI JOIN calendar_days ON day = usage_date,
    unnest(['month', 'quarter', 'year']) AS kinds (period_kind)
WHERE feature_name IS NOT NULL
GROUP BY ALL
