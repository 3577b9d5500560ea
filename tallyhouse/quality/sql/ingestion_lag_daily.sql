SELECT log_name, timezone('UTC', ingested_ts)::DATE AS ingest_date,
       count(*) AS event_count,
       count(*) FILTER (lag > 86400) AS late_events,
       count(*) FILTER (lag < 0) AS future_events,
       count(*) FILTER (timezone('UTC', event_ts) < date_trunc('month', timezone('UTC', ingested_ts)))
           AS earlier_month_events,
       median(lag) AS median_lag_seconds,
       max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(ingested_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM {{all_events}})
GROUP BY ALL
