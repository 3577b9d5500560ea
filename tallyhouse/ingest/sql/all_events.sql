SELECT 'billing_events' AS log_name, * FROM billing_events
UNION ALL BY NAME SELECT 'payment_events' AS log_name, * FROM payment_events
UNION ALL BY NAME SELECT 'product_events' AS log_name, * FROM product_events
