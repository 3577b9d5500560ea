SELECT (row_number() OVER (ORDER BY high_risk_months DESC, medium_risk_months DESC, revenue_usd DESC, customer_id))
           ::INTEGER AS risk_rank, *
FROM (
    SELECT customer_id,
           count(*) FILTER (risk_segment = 'high') AS high_risk_months,
           count(*) FILTER (risk_segment = 'medium') AS medium_risk_months,
           sum(revenue_usd)::DECIMAL(22, 2) AS revenue_usd
    FROM {{customer_risk_segments}}
    GROUP BY customer_id
)
QUALIFY risk_rank <= 100
