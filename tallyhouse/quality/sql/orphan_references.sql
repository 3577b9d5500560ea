WITH users_of_ids AS (
    SELECT log_name AS table_name, customer_id, subscription_id, user_id FROM {{all_events}}
    UNION ALL SELECT 'invoices', customer_id, subscription_id, NULL FROM invoices
    UNION ALL SELECT 'subscriptions', customer_id, NULL, NULL FROM subscriptions
    UNION ALL SELECT 'app_users', customer_id, NULL, NULL FROM app_users
)
SELECT *, count(*) AS referring_rows
FROM (
    SELECT table_name, 'customer_id' AS column_name, customer_id AS missing_id
    FROM users_of_ids ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT table_name, 'subscription_id', subscription_id
    FROM users_of_ids ANTI JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT table_name, 'user_id', user_id
    FROM users_of_ids ANTI JOIN app_users USING (user_id)
    WHERE table_name = 'product_events'
)
WHERE missing_id IS NOT NULL
GROUP BY table_name, column_name, missing_id
