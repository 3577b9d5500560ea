WITH invoice_months AS (
    SELECT month, invoice_id, bool_or(is_success) AS paid, bool_or(is_failure) AS failed
    FROM {{charge_events}}
    WHERE NOT is_attempt
    GROUP BY ALL
)
SELECT month,
       count(*) AS invoices,
       count(*) FILTER (paid) AS succeeded_invoices,
       count(*) FILTER (failed) AS failed_invoices,
       failed_invoices / invoices AS failure_rate_pct,
       CAST(round(100 * sum(max_attempts) / nullif(count(max_attempts), 0)) / 100 AS DECIMAL(10, 2)) AS avg_attempts
FROM invoice_months JOIN {{invoice_outcomes}} USING (invoice_id)
GROUP BY month
