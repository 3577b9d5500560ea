WITH invoices AS (
    SELECT *, invoice_id IN (SELECT invoice_id FROM payment_events WHERE event_name = 'payment_failed') AS failed
    FROM {{issued_invoices}}
    WHERE subscription_id IS NOT NULL
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY subscription_id ORDER BY event_ts, invoice_id) AS place,
           row_number() OVER (PARTITION BY subscription_id, failed ORDER BY event_ts, invoice_id) AS place_in_kind,
           count(*) OVER (PARTITION BY subscription_id) AS last_place
    FROM invoices
)
SELECT subscription_id, arg_min(invoice_id, place) AS first_invoice_id,
       min(event_ts) AS first_invoice_ts, max(event_ts) AS last_invoice_ts,
       count(*) AS streak_length, sum(usd)::DECIMAL(22, 2) AS failed_usd, bool_or(place = last_place) AS is_current
FROM placed
WHERE failed
GROUP BY subscription_id, place - place_in_kind
HAVING count(*) >= 2
