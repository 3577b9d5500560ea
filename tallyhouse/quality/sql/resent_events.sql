SELECT log_name, event_id,
       first_value(event_id) OVER (
           PARTITION BY log_name, event_ts, event_name, event_version, source_system, environment, customer_id, user_id,
                        subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd,
                        payment_id, attempt_number, status, failure_reason,
                        session_id, feature_name, feature_action, channel, device, country, raw_payload
           ORDER BY ingested_ts, event_id
       ) AS original_event_id,
       event_name, customer_id, amount_usd
FROM {{all_events}}
QUALIFY event_id <> original_event_id
