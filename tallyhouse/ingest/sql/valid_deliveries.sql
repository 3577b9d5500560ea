SELECT * EXCLUDE (received_ts, parsed_ts, parsed_version, parsed_attempt, parsed_amount, repaired_payload)
         REPLACE (parsed_ts AS event_ts, parsed_version AS event_version, parsed_attempt AS attempt_number,
                  parsed_amount AS amount_usd, repaired_payload AS raw_payload)
FROM {{parsed_deliveries}} ANTI JOIN {{inbox_rejects}} USING (log_name, delivery_id)
