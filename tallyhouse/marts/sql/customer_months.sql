WITH activity AS (
    SELECT 'billing.' || event_name AS kind, event_ts, customer_id, usd FROM {{billed_rows}}
    UNION ALL BY NAME
    SELECT 'payment.' || event_name AS kind, event_ts, customer_id, attempt_number FROM {{charge_events}}
    UNION ALL BY NAME
    SELECT 'product.' || event_name AS kind, event_ts, customer_id FROM {{stage_product}}
)
SELECT CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, customer_id,
       CAST(coalesce(sum(usd), 0) AS DECIMAL(22, 2)) AS revenue_usd,
       count(*) FILTER (kind = 'billing.invoice_created') AS invoice_events,
       count(*) FILTER (kind = 'payment.payment_succeeded') AS success_events,
       count(*) FILTER (kind = 'payment.payment_failed') AS failure_events,
       count(*) FILTER (kind = 'payment.payment_attempted') AS attempt_events,
       sum(attempt_number) FILTER (kind = 'payment.payment_attempted') AS attempt_number_sum,
       count(*) FILTER (kind = 'product.session_started') AS sessions,
       count(*) FILTER (kind = 'product.feature_used') AS feature_actions,
       count(*) FILTER (kind = 'product.cancel_intent') AS cancel_intents
FROM activity
GROUP BY ALL
