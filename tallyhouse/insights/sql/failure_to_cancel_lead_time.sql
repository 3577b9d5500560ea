SELECT intent.event_id AS cancel_event_id, intent.customer_id, intent.event_ts AS cancel_ts,
       count(failure.event_id) AS prior_failures,
       last(failure.invoice_id ORDER BY failure.event_ts, failure.event_id) AS failed_invoice_id,
       max(failure.event_ts) AS failure_ts,
       (epoch_us(cancel_ts) - epoch_us(failure_ts)) / 3600e6 AS lead_hours
FROM product_events AS intent
LEFT JOIN (FROM payment_events WHERE event_name = 'payment_failed') AS failure
       ON failure.customer_id = intent.customer_id AND failure.event_ts <= intent.event_ts
WHERE intent.event_name = 'cancel_intent'
GROUP BY intent.event_id, intent.customer_id, intent.event_ts
