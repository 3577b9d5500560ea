SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id, user_id,
       invoice_id, payment_id, attempt_number, amount_usd, status, failure_reason, raw_payload
FROM {{logs_after_batches}}
WHERE log_name = 'payment_events'
