-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
WITH totals AS (
    SELECT month, plan_id, count(DISTINCT customer_id) AS paying_customers,
           CAST(sum(amount_usd) * 100 AS HUGEINT) AS cents, count(amount_usd) AS priced
    FROM {{billed_rows}}
    GROUP BY ALL
)
SELECT month, plan_id, paying_customers,
       CAST(cents * 0.01 AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(sign(cents) * ((2 * abs(cents) + priced) // nullif(2 * priced, 0)) * 0.01 AS DECIMAL(12, 2)) AS arpu_usd
FROM totals
