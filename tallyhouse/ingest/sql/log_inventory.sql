SELECT log_name, date_trunc('month', timezone('UTC', event_ts))::DATE AS month,
       count(*) AS event_count, count(DISTINCT event_id) AS event_ids, count(DISTINCT customer_id) AS customer_ids,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM {{all_events}}
GROUP BY ALL
