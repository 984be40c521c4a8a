-- uses: clean_feature_usage, clean_subscriptions
SELECT u.*, s.account_id, s.start_date
FROM clean_feature_usage AS u JOIN clean_subscriptions AS s USING (subscription_id)
