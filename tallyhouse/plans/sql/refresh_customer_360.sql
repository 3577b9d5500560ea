WITH loads AS (
    SELECT date_trunc('month', timezone('UTC', event_ts))::DATE AS month, customer_id,
           max(CASE WHEN ingested_ts < TIMESTAMPTZ '2024-12-01 00:00:00Z' THEN 0
                    WHEN ingested_ts < TIMESTAMPTZ '2024-12-16 00:00:00Z' THEN 1
                    ELSE 2 END) AS last_load
    FROM {{all_events}}
    WHERE log_name = 'product_events'
       OR log_name = 'billing_events' AND event_name = 'invoice_created'
       OR log_name = 'payment_events' AND event_name IN ('payment_attempted', 'payment_succeeded', 'payment_failed')
    GROUP BY ALL
)
SELECT * FROM {{customer_360}} JOIN loads USING (month, customer_id)
