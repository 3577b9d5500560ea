SELECT * EXCLUDE (ingested_ts, user_id)
         REPLACE (lower(status) AS status, nullif(failure_reason, '') AS failure_reason)
FROM payment_events
WHERE invoice_id IS NOT NULL
