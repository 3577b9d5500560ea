WITH fates AS (
    SELECT log_name, batch_id,
           (log_name, delivery_id) IN (SELECT (log_name, delivery_id) FROM {{inbox_rejects}}) AS rejected,
           (log_name, delivery_id) IN (
               SELECT (log_name, delivery_id) FROM {{logs_after_batches}} WHERE delivery_id IS NOT NULL
           ) AS entered
    FROM {{parsed_deliveries}}
)
SELECT log_name, batch_id,
       count(*) AS submitted,
       count(*) FILTER (rejected) AS invalid,
       invalid = 0 AS accepted,
       count(*) FILTER (entered) AS inserted,
       if(accepted, count(*) FILTER (NOT entered), 0) AS skipped,
       0::BIGINT AS inserted_on_replay
FROM fates
GROUP BY log_name, batch_id
