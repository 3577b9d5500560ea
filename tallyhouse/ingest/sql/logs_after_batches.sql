-- Stored events have no delivery id and so come before every delivery.
SELECT *
FROM (
    SELECT * FROM {{all_events}}
    UNION ALL BY NAME
    SELECT * FROM {{valid_deliveries}} ANTI JOIN {{inbox_rejects}} USING (log_name, batch_id)
)
QUALIFY row_number() OVER (PARTITION BY log_name, event_id ORDER BY delivery_id NULLS FIRST) = 1
