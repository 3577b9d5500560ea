SELECT event_id, event_ts, event_name, event_version, source_system, environment, customer_id, user_id,
       subscription_id, invoice_id, plan_id, old_plan_id, new_plan_id, amount_usd, raw_payload
FROM {{logs_after_batches}}
WHERE log_name = 'billing_events'
