SELECT plan_id, len(rates) AS months, rates[1] AS flat_failure_rate
FROM (SELECT plan_id, list(failure_rate_pct) AS rates FROM {{payment_reliability_by_plan}} GROUP BY plan_id)
WHERE list_unique(rates) < 2
