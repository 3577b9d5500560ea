WITH months AS (
    SELECT month, sum(usd)::DECIMAL(22, 2) AS revenue_usd, count(DISTINCT customer_id) AS paying_customers
    FROM {{billed_rows}}
    GROUP BY month
)
SELECT now.*, earlier.revenue_usd AS previous_revenue_usd,
       (now.revenue_usd - earlier.revenue_usd)::DOUBLE / nullif(earlier.revenue_usd, 0) AS growth_rate
FROM months AS now LEFT JOIN months AS earlier ON earlier.month + INTERVAL 1 MONTH = now.month
