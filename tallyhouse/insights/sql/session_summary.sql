SELECT customer_id, user_id, session_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_seconds,
       bool_or(event_name = 'session_started') AS has_start,
       count(*) FILTER (event_name = 'feature_used') AS feature_actions,
       count(DISTINCT feature_name) FILTER (event_name = 'feature_used') AS distinct_features,
       first(feature_name ORDER BY event_ts, event_id) FILTER (event_name = 'feature_used' AND feature_name IS NOT NULL)
           AS first_feature
FROM product_events
WHERE event_name IN ('session_started', 'feature_used') AND session_id IS NOT NULL
GROUP BY customer_id, user_id, session_id
