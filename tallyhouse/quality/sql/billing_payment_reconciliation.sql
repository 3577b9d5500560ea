WITH collections AS (
    SELECT * FROM {{charge_events}}
    WHERE is_success
    QUALIFY row_number() OVER (PARTITION BY invoice_id, payment_id ORDER BY event_ts, event_id) = 1
)
SELECT invoice_id,
       any_value(bill.amount_usd) AS billed_usd,
       count(payment_id) AS payments,
       coalesce(sum(collections.amount_usd), 0)::DECIMAL(22, 2) AS collected_usd,
       (billed_usd - collected_usd)::DECIMAL(22, 2) AS balance_usd,
       CASE WHEN count(bill.event_id) = 0 THEN 'unbilled'
            WHEN billed_usd IS NULL THEN 'unpriced'
            WHEN balance_usd = 0 THEN 'matched'
            WHEN payments = 0 THEN 'unpaid'
            WHEN balance_usd > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS finding
FROM {{issued_invoices}} AS bill FULL JOIN collections USING (invoice_id)
GROUP BY invoice_id
