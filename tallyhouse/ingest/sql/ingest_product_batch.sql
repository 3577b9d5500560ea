SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id, user_id,
       session_id, feature_name, feature_action, channel, device, country, raw_payload
FROM {{logs_after_batches}}
WHERE log_name = 'product_events'
