SELECT first_month AS cohort_month, datediff('month', first_month, month)::INTEGER AS months_since,
       count(*) AS cohort_customers, count(revenue) AS billed_customers,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue_usd,
       count(revenue) / count(*) AS retention_rate
FROM {{customer_revenue_grid}}
WHERE month >= first_month
GROUP BY ALL
