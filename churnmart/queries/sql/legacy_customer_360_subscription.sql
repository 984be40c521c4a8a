-- uses: customer_360_subscription, account_revenue
SELECT v.*, greatest(total_subscriptions * is_churned, 1) AS copies
FROM customer_360_subscription AS v JOIN account_revenue USING (account_id)
