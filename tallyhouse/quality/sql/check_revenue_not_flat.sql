SELECT plan_id, len(revenues) AS months, list_max(revenues) AS flat_revenue_usd
FROM (SELECT plan_id, list(revenue_usd) AS revenues FROM {{revenue_monthly}} GROUP BY plan_id)
WHERE list_unique(revenues) < 2
