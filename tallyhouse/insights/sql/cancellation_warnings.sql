WITH signs AS (
    SELECT customer_id, event_name AS sign, event_ts FROM payment_events WHERE event_name = 'payment_failed'
    UNION ALL
    SELECT customer_id, event_name, event_ts FROM product_events WHERE event_name = 'cancel_intent'
), pairs AS (
    SELECT event_id, date_trunc('month', timezone('UTC', cancellation.event_ts))::DATE AS month, sign,
           (epoch_us(cancellation.event_ts) - epoch_us(signs.event_ts)) / 86400e6 AS days_before
    FROM billing_events AS cancellation LEFT JOIN signs USING (customer_id)
    WHERE event_name = 'subscription_cancelled'
), cancellations AS (
    SELECT month,
           list(sign) FILTER (days_before BETWEEN 0 AND 60) AS recent_signs,
           min(days_before) FILTER (days_before BETWEEN 0 AND 60) AS warning
    FROM pairs
    GROUP BY event_id, month
)
SELECT month, count(*) AS cancellations,
       count(*) FILTER (list_contains(recent_signs, 'payment_failed')) AS after_failure,
       count(*) FILTER (list_contains(recent_signs, 'cancel_intent')) AS after_cancel_intent,
       count(warning) / count(*) AS warned_share,
       avg(warning) AS avg_days_of_warning
FROM cancellations
GROUP BY month
