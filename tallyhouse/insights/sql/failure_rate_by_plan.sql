SELECT plan_id, sum(mart.invoices)::BIGINT AS invoices, sum(mart.failed_invoices)::BIGINT AS failed_invoices,
       sum(mart.failed_invoices) / sum(mart.invoices) AS failure_rate,
       first(month ORDER BY failure_rate_pct DESC, month) AS worst_month,
       max(failure_rate_pct) AS worst_month_rate
FROM {{payment_reliability_by_plan}} AS mart
GROUP BY plan_id
