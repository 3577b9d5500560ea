WITH failures AS (
    SELECT invoice_id, customer_id, event_ts AS failure_ts,
           event_ts - to_hours(720) AS since, event_ts + to_hours(720) AS until
    FROM payment_events
    WHERE event_name = 'payment_failed'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) = 1
)
SELECT invoice_id, customer_id, failure_ts,
       count(*) FILTER (event_ts >= since AND event_ts < failure_ts) AS sessions_before,
       count(*) FILTER (event_ts >= failure_ts AND event_ts < until) AS sessions_after,
       sessions_after - sessions_before AS session_change,
       coalesce(since >= (SELECT min(event_ts) FROM product_events)
                AND until <= (SELECT max(event_ts) FROM product_events), false) AS fully_observed
FROM failures LEFT JOIN (FROM product_events WHERE event_name = 'session_started') USING (customer_id)
GROUP BY invoice_id, customer_id, failure_ts, since, until
