-- The events that the entity tables stand for, less their ids and payloads, whose spelling is not fixed.
SELECT timezone('UTC', day::TIMESTAMP) AS event_ts, event_name,
       1 AS event_version, 'billing_system' AS source_system, 'prod' AS environment,
       customer_id, subscription_id, invoice_id, nullif(plan_id, '') AS plan_id, amount_usd
FROM (
    SELECT DISTINCT 'subscription_created' AS event_name, start_date AS day, * FROM subscriptions
    UNION ALL BY NAME
    SELECT DISTINCT 'invoice_created' AS event_name, invoice_date AS day, * FROM invoices WHERE invoice_id <> ''
)
WHERE day IS NOT NULL AND customer_id <> '' AND subscription_id <> ''
