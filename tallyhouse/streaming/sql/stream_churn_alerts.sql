SELECT date_trunc('month', timezone('UTC', failure.event_ts))::DATE AS month, customer_id,
       min(greatest(failure.ingested_ts, intent.ingested_ts)) AS known_ts
FROM payment_events AS failure JOIN product_events AS intent USING (customer_id)
WHERE failure.event_name = 'payment_failed' AND intent.event_name = 'cancel_intent'
  AND date_trunc('month', timezone('UTC', intent.event_ts)) = month
GROUP BY ALL
