SELECT period_kind, date_trunc(period_kind, month)::DATE AS period_start, plan_id,
       sum(usd)::DECIMAL(22, 2) AS revenue_usd, count(DISTINCT customer_id) AS paying_customers
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period_kind FROM {{billed_rows}})
GROUP BY ALL
