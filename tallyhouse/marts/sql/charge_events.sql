SELECT *,
       CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month,
       event_name = 'payment_attempted' AS is_attempt,
       event_name = 'payment_succeeded' AS is_success,
       event_name = 'payment_failed' AS is_failure,
       CASE WHEN json_valid(raw_payload) THEN trim(raw_payload ->> '$.failure_reason', ' ') END AS sent,
       CASE WHEN sent <> '' THEN lower(sent) ELSE 'unknown' END AS gateway_reason
FROM {{stage_payments}}
WHERE event_name IN ('payment_attempted', 'payment_succeeded', 'payment_failed')
