SELECT month, plan_id, count(DISTINCT invoice_id) AS lost_invoices, count(DISTINCT customer_id) AS affected_customers,
       sum(usd)::DECIMAL(22, 2) AS recoverable_usd
FROM {{lost_rows}}
GROUP BY ALL
