SELECT plan_id, count(*) AS months,
       avg(revenue_usd)::DOUBLE AS mean_revenue_usd,
       stddev_samp(revenue_usd) AS stddev_revenue_usd,
       stddev_revenue_usd / nullif(mean_revenue_usd, 0) AS variation,
       if(months > 1, regr_slope(revenue_usd, datediff('month', DATE '2000-01-01', month)), NULL) AS slope_usd_per_month
FROM {{revenue_by_plan}}
GROUP BY plan_id
