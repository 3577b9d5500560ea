SELECT month, plan_id,
       count(*) AS invoices,
       count(paid_ts) AS succeeded_invoices,
       count(first_failed_ts) AS failed_invoices,
       failed_invoices / invoices AS failure_rate_pct,
       CAST(round(100 * sum(max_attempts) / nullif(count(max_attempts), 0)) / 100 AS DECIMAL(10, 2)) AS avg_attempts
FROM {{billed_rows}} JOIN {{invoice_outcomes}} USING (invoice_id)
WHERE plan_id IS NOT NULL AND outcome <> 'open'
GROUP BY month, plan_id
