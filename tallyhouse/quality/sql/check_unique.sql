SELECT table_name, repeated_id, count(*) AS occurrences
FROM (
    SELECT 'customers' AS table_name, customer_id AS repeated_id FROM customers
    UNION ALL SELECT 'app_users', user_id FROM app_users
    UNION ALL SELECT 'subscriptions', subscription_id FROM subscriptions
    UNION ALL SELECT 'invoices', invoice_id FROM invoices
    UNION ALL SELECT log_name, event_id FROM {{all_events}}
    UNION ALL SELECT 'billing_inbox', event_id FROM billing_inbox
    UNION ALL SELECT 'payment_inbox', event_id FROM payment_inbox
    UNION ALL SELECT 'product_inbox', event_id FROM product_inbox
)
WHERE repeated_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
