WITH outcomes AS (
    SELECT *, count(DISTINCT invoice_id) OVER (PARTITION BY month) AS settled
    FROM {{charge_events}}
    WHERE NOT is_attempt
)
SELECT month AS month_start,
       gateway_reason AS failure_reason,
       count(DISTINCT invoice_id) AS failed_invoices,
       settled AS total_invoices,
       failed_invoices / settled AS failure_rate_pct
FROM outcomes
WHERE is_failure
GROUP BY month, gateway_reason, settled
