SELECT invoice_id,
       count(*) FILTER (is_attempt) AS attempt_events,
       max(attempt_number) FILTER (is_attempt) AS max_attempts,
       min(event_ts) FILTER (is_attempt) AS first_attempt_ts,
       min(event_ts) FILTER (is_failure) AS first_failed_ts,
       min(event_ts) FILTER (is_success) AS paid_ts,
       CASE WHEN bool_or(is_success) AND bool_or(is_failure) THEN 'mixed'
            WHEN bool_or(is_success) THEN 'paid'
            WHEN bool_or(is_failure) THEN 'lost'
            ELSE 'open' END AS outcome
FROM {{charge_events}}
GROUP BY invoice_id
