WITH documents AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, to_json(customers) AS document FROM customers
    UNION ALL SELECT 'app_users', user_id, to_json(app_users) FROM app_users
    UNION ALL SELECT 'subscriptions', subscription_id, to_json(subscriptions) FROM subscriptions
    UNION ALL SELECT 'invoices', invoice_id, to_json(invoices) FROM invoices
)
SELECT table_name, column_name, row_id, count(*) AS occurrences
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
WHERE json_type(document, column_name) = 'NULL'
GROUP BY ALL
