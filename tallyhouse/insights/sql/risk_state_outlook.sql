WITH RECURSIVE segments AS {{customer_risk_segments}}, grid AS (
    SELECT customer_id,
           unnest(generate_series(min(month), (SELECT max(month) FROM segments), INTERVAL 1 MONTH))::DATE AS month
    FROM segments
    GROUP BY customer_id
), moves AS (
    SELECT coalesce(risk_segment, 'inactive') AS origin,
           lead(coalesce(risk_segment, 'inactive')) OVER (PARTITION BY customer_id ORDER BY month) AS destination
    FROM grid LEFT JOIN segments USING (customer_id, month)
), states AS (
    SELECT unnest(['high', 'medium', 'low', 'inactive']) AS origin
), chances AS (
    SELECT origin, target,
           coalesce(avg((destination = target)::INTEGER), (origin = target)::INTEGER) AS chance
    FROM (SELECT origin, unnest((SELECT list(origin) FROM states)) AS target FROM states) LEFT JOIN moves USING (origin)
    GROUP BY origin, target
), outlook AS (
    SELECT 0 AS months_ahead, origin AS risk_state,
           (SELECT count(*) FROM moves WHERE moves.origin = states.origin AND destination IS NULL)::DOUBLE
               AS expected_customers
    FROM states
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM outlook JOIN chances ON origin = risk_state
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM outlook
