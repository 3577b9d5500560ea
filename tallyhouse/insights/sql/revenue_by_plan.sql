WITH plan_months AS (
    SELECT month, plan_id, sum(usd)::DECIMAL(22, 2) AS revenue_usd FROM {{billed_rows}} GROUP BY ALL
)
SELECT now.*,
       now.revenue_usd::DOUBLE / nullif(sum(now.revenue_usd) OVER (PARTITION BY now.month), 0) AS revenue_share,
       (now.revenue_usd - earlier.revenue_usd)::DECIMAL(22, 2) AS change_usd
FROM plan_months AS now
LEFT JOIN plan_months AS earlier
       ON earlier.month + INTERVAL 1 MONTH = now.month AND earlier.plan_id IS NOT DISTINCT FROM now.plan_id
