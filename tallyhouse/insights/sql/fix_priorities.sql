SELECT *,
       (rank() OVER (ORDER BY lost_usd DESC))::INTEGER AS priority,
       (sum(lost_usd) OVER (ORDER BY lost_usd DESC))::DOUBLE / nullif(sum(lost_usd) OVER (), 0) AS cumulative_share,
       lost_usd::DOUBLE / (SELECT nullif(sum(usd), 0) FROM {{billed_rows}}) AS billed_share
FROM (
    SELECT plan_id, failure_reason, count(DISTINCT invoice_id) AS lost_invoices, sum(usd)::DECIMAL(22, 2) AS lost_usd
    FROM {{lost_rows}}
    GROUP BY ALL
)
