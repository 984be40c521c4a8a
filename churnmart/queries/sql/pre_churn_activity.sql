-- uses: clean_churn_events, account_usage, clean_support_tickets
SELECT
    churn_event_id, account_id, churn_date, usage_last_30d, usage_prior_30d, tickets.*,
    days_since_last_use
FROM
    clean_churn_events AS e,
    LATERAL (
        SELECT
            coalesce(sum(usage_count) FILTER (age <= 30), 0)::BIGINT AS usage_last_30d,
            coalesce(sum(usage_count) FILTER (age BETWEEN 31 AND 60), 0)::BIGINT AS usage_prior_30d,
            min(age)::INT AS days_since_last_use
        FROM (
            SELECT *, churn_date - usage_date AS age
            FROM account_usage
            WHERE account_id = e.account_id
        )
        WHERE age > 0
    ) AS used,
    LATERAL (
        SELECT
            count(*) FILTER (age BETWEEN 1 AND 30) AS tickets_last_30d,
            count(*) FILTER (age BETWEEN 31 AND 60) AS tickets_prior_30d
        FROM (
            SELECT churn_date - submitted_at AS age
            FROM clean_support_tickets
            WHERE account_id = e.account_id
        )
    ) AS tickets
