-- uses: raw_row_counts, load_accounts, load_subscriptions, load_churn_events, late_usage
-- uses: load_support_tickets
WITH outcomes (table_name, is_new, is_same) AS (
    SELECT 'raw_accounts', s.account_id IS NULL, s IS NOT DISTINCT FROM d
    FROM (SELECT * EXCLUDE (created_at) FROM load_accounts) AS d
    LEFT JOIN (SELECT * EXCLUDE (created_at) FROM raw_accounts) AS s USING (account_id)
    UNION ALL
    SELECT 'raw_subscriptions', s.account_id IS NULL, s IS NOT DISTINCT FROM d
    FROM (SELECT * EXCLUDE (created_at) FROM load_subscriptions) AS d
    LEFT JOIN (SELECT * EXCLUDE (created_at) FROM raw_subscriptions) AS s USING (subscription_id)
    UNION ALL
    SELECT 'raw_churn_events', s.account_id IS NULL, s IS NOT DISTINCT FROM d
    FROM (SELECT * EXCLUDE (created_at) FROM load_churn_events) AS d
    LEFT JOIN (SELECT * EXCLUDE (created_at) FROM raw_churn_events) AS s USING (churn_event_id)
    UNION ALL
    SELECT 'raw_support_tickets', s.account_id IS NULL, s IS NOT DISTINCT FROM d
    FROM (SELECT * EXCLUDE (created_at) FROM load_support_tickets) AS d
    LEFT JOIN (SELECT * EXCLUDE (created_at) FROM raw_support_tickets) AS s USING (ticket_id)
    UNION ALL
    SELECT 'raw_feature_usage', true, false FROM late_usage
    UNION ALL
    SELECT 'raw_feature_usage', false, true
    FROM (SELECT * EXCLUDE (created_at) FROM load_feature_usage EXCEPT FROM late_usage)
)
SELECT
    table_name,
    row_count AS rows_before,
    count(*) FILTER (is_new) AS inserted_rows,
    count(*) FILTER (NOT is_new AND NOT is_same) AS updated_rows,
    count(*) FILTER (is_same) AS unchanged_rows,
    row_count + inserted_rows AS rows_after
FROM raw_row_counts LEFT JOIN outcomes USING (table_name)
GROUP BY table_name, row_count
