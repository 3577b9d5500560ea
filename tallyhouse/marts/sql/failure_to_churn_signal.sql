SELECT month, customer_id, failure_events AS failed_invoices, cancel_intents,
       CAST(failure_events > 0 AND cancel_intents > 0 AS INTEGER) AS failure_and_cancel_same_month
FROM {{customer_months}}
WHERE failure_events > 0 OR cancel_intents > 0
