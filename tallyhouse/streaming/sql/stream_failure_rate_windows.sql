WITH placed AS (
    SELECT *, to_timestamp((floor(epoch_us(event_ts) / 21600e6) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM {{charge_events}}
    WHERE NOT is_attempt
)
SELECT window_start, window_start + to_hours(24) AS window_end,
       count(*) AS terminal_events,
       count(*) FILTER (is_failure) AS failed_events,
       sum(if(is_failure, amount_usd, 0))::DECIMAL(22, 2) AS failed_usd,
       failed_events / terminal_events AS failure_rate,
       5 * failed_events > terminal_events AS is_alert
FROM placed
GROUP BY window_start
