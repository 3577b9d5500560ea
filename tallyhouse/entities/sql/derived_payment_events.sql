-- The events that the invoice table stands for, less their ids and payloads, whose spelling is not fixed.
WITH charged AS (
    SELECT DISTINCT * FROM {{repair_invoice_outcomes}}
    WHERE COLUMNS('^(invoice_id|subscription_id|customer_id|invoice_date|amount_usd)$')::VARCHAR <> ''
), steps AS (
    SELECT *, 'payment_attempted' AS event_name, unnest(generate_series(1, attempts))::INTEGER AS number FROM charged
    UNION ALL
    SELECT *, 'payment_' || final_status, attempts FROM charged
)
SELECT timezone('UTC', invoice_date + to_hours(2 * number)) AS event_ts, event_name,
       customer_id, invoice_id, number AS attempt_number, amount_usd,
       if(number < attempts, 'failed', final_status) AS status,
       CASE WHEN final_status = 'failed' THEN coalesce(nullif(failure_reason, ''), 'unknown')
            WHEN number < attempts THEN 'unknown' END AS failure_reason
FROM steps
