SELECT plan_id, round_even((100 * sum(amount_usd))::BIGINT / count(amount_usd), 0) / 100 AS mean_amount_usd
FROM invoices
WHERE plan_id IS NOT NULL
GROUP BY plan_id
