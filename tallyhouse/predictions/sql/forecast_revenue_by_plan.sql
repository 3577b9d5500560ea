WITH revenue AS (
    SELECT plan_id, datediff('month', DATE '2024-09-01', month) AS time, sum(usd) AS usd
    FROM {{billed_rows}}
    GROUP BY ALL
), series AS (
    SELECT grid.*, coalesce(usd, 0) AS usd
    FROM (SELECT plan_id, unnest(generate_series(greatest(min(time), -5), 3)) AS time
          FROM revenue WHERE revenue.time <= 0 GROUP BY plan_id) AS grid
    LEFT JOIN revenue ON revenue.time = grid.time AND revenue.plan_id IS NOT DISTINCT FROM grid.plan_id
), lines AS (
    SELECT plan_id, if(count(*) > 1, regr_slope(usd, time), 0) AS slope, avg(usd) - slope * avg(time) AS level
    FROM series
    WHERE time <= 0
    GROUP BY plan_id
)
SELECT (DATE '2024-09-01' + to_months(time))::DATE AS month, lines.plan_id, usd::DECIMAL(22, 2) AS actual_usd,
       greatest(level + slope * [0.9, 0.9 + 0.81, 0.9 + 0.81 + 0.729][time], 0) AS forecast_usd
FROM series JOIN lines ON lines.plan_id IS NOT DISTINCT FROM series.plan_id
WHERE time > 0
