SELECT * EXCLUDE (ingested_ts, user_id, old_plan_id, new_plan_id) REPLACE (upper(plan_id) AS plan_id)
FROM billing_events
WHERE customer_id IS NOT NULL
