WITH fields AS (
    SELECT log_name, delivery_id, batch_id, field.*
    FROM {{parsed_deliveries}}, LATERAL (VALUES
        ('event_id', event_id, true, true),
        ('event_ts', event_ts, true, parsed_ts IS NOT NULL),
        ('event_name', event_name, true, true),
        ('event_version', event_version, true, parsed_version IS NOT NULL),
        ('source_system', source_system, true, true),
        ('environment', environment, true, true),
        ('customer_id', customer_id, true, true),
        ('user_id', user_id, log_name = 'product_events', true),
        ('invoice_id', invoice_id, log_name = 'payment_events', true),
        ('payment_id', payment_id, log_name = 'payment_events', true),
        ('attempt_number', attempt_number, log_name = 'payment_events', parsed_attempt IS NOT NULL),
        ('amount_usd', amount_usd, log_name = 'payment_events', parsed_amount IS NOT NULL),
        ('raw_payload', raw_payload, false, repaired_payload IS NOT NULL)
    ) AS field (column_name, bad_value, required, readable)
)
SELECT log_name, delivery_id, column_name, batch_id, if(bad_value IS NULL, 'missing', 'malformed') AS problem, bad_value
FROM fields
WHERE if(bad_value IS NULL, required, NOT readable)
