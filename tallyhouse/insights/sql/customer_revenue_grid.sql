-- Every billed customer in every calendar month of the billed span; revenue is null where they were not billed.
WITH billed AS (
    SELECT customer_id, month, sum(usd) AS revenue FROM {{billed_rows}} GROUP BY ALL
), grid AS (
    SELECT customer_id, first_month,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM billed))::DATE AS month
    FROM (SELECT customer_id, min(month) AS first_month FROM billed GROUP BY customer_id)
)
SELECT *, lag(revenue) OVER (PARTITION BY customer_id ORDER BY month) AS previous
FROM grid LEFT JOIN billed USING (customer_id, month)
