SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'app_users', count(*) FROM app_users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'invoices', count(*) FROM invoices
