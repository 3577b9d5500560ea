WITH seen AS (
    SELECT invoice_id, max(event_ts) AS last_event_ts
    FROM (SELECT invoice_id, event_ts FROM {{billed_rows}} UNION ALL SELECT invoice_id, event_ts FROM {{charge_events}})
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id, event_ts AS invoiced_ts, plan_id, amount_usd, max_attempts,
       CASE WHEN outcome IN ('paid', 'mixed') THEN 'paid'
            WHEN outcome = 'lost' THEN 'lost'
            WHEN outcome = 'open' THEN 'in_progress'
            ELSE 'billed' END AS invoice_state,
       last_event_ts
FROM seen LEFT JOIN {{issued_invoices}} USING (invoice_id) LEFT JOIN {{invoice_outcomes}} USING (invoice_id)
