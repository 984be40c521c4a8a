-- uses: load_subscriptions
WITH unchanged AS (
    SELECT * EXCLUDE (created_at) FROM load_subscriptions
    INTERSECT
    SELECT * EXCLUDE (created_at) FROM raw_subscriptions
)
SELECT *, 'kept' AS merge_action
FROM raw_subscriptions ANTI JOIN load_subscriptions USING (subscription_id)
UNION ALL
SELECT *, 'inserted' FROM load_subscriptions ANTI JOIN raw_subscriptions USING (subscription_id)
UNION ALL
SELECT
    d.* REPLACE (s.created_at AS created_at),
    if(subscription_id IN (SELECT subscription_id FROM unchanged), 'unchanged', 'updated')
FROM load_subscriptions AS d JOIN raw_subscriptions AS s USING (subscription_id)
