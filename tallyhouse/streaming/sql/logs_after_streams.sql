-- Stored events have no delivery id and so come before every delivery. A stream repairs no payloads.
SELECT *
FROM (
    SELECT * FROM {{all_events}}
    UNION ALL BY NAME
    SELECT * FROM {{valid_deliveries}} WHERE raw_payload IS NOT DISTINCT FROM strict_payload
)
QUALIFY row_number() OVER (PARTITION BY log_name, event_id ORDER BY delivery_id NULLS FIRST) = 1
