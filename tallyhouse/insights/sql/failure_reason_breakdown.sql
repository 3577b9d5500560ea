SELECT gateway_reason AS failure_reason, count(*) AS failed_invoices, count(*) / sum(count(*)) OVER () AS failure_share
FROM (SELECT DISTINCT gateway_reason, invoice_id, month FROM {{charge_events}} WHERE is_failure)
GROUP BY gateway_reason
