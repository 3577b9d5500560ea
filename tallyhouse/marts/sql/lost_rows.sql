WITH latest_failures AS (
    SELECT invoice_id, gateway_reason AS failure_reason
    FROM {{charge_events}}
    WHERE is_failure
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts DESC, event_id DESC) = 1
)
SELECT *
FROM {{billed_rows}} JOIN latest_failures USING (invoice_id)
WHERE invoice_id NOT IN (SELECT invoice_id FROM payment_events WHERE event_name = 'payment_succeeded')
