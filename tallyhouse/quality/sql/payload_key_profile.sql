WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY log_name, event_name) AS events_of_name,
           if(json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{'), raw_payload, '{}') AS document
    FROM {{all_events}}
), members AS (
    SELECT log_name, event_name, event_ts, events_of_name, member.key AS payload_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM events, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY log_name, event_id, member.key ORDER BY member.id DESC) = 1
)
SELECT log_name, event_name, payload_key, json_type,
       count(*) AS event_count, count(*) / any_value(events_of_name) AS event_share,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM members
GROUP BY ALL
