SELECT table_name, grain_key, count(*) AS cnt
FROM (
    SELECT 'payment_events' AS table_name, invoice_id || '|' || event_name || '|' || attempt_number AS grain_key
    FROM payment_events
    UNION ALL
    SELECT 'invoices', subscription_id || '|' || invoice_date FROM invoices
)
GROUP BY ALL
HAVING cnt > 1
