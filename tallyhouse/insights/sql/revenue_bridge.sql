SELECT month,
       coalesce(sum(previous), 0)::DECIMAL(22, 2) AS opening_usd,
       coalesce(sum(revenue) FILTER (month = first_month), 0)::DECIMAL(22, 2) AS new_usd,
       coalesce(sum(revenue) FILTER (month > first_month AND previous IS NULL), 0)::DECIMAL(22, 2) AS returned_usd,
       coalesce(sum(revenue - previous) FILTER (revenue > previous), 0)::DECIMAL(22, 2) AS expansion_usd,
       coalesce(sum(revenue - previous) FILTER (revenue < previous), 0)::DECIMAL(22, 2) AS contraction_usd,
       coalesce(-sum(previous) FILTER (revenue IS NULL), 0)::DECIMAL(22, 2) AS lapsed_usd,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS closing_usd
FROM {{customer_revenue_grid}}
GROUP BY month
