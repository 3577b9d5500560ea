WITH final_logs AS MATERIALIZED (
    FROM {{logs_after_batches}}
), later AS (
    WITH billing_events AS (FROM final_logs WHERE log_name = 'billing_events'),
         payment_events AS (FROM final_logs WHERE log_name = 'payment_events'),
         product_events AS (FROM final_logs WHERE log_name = 'product_events')
    FROM {{mart_rows}}
)
SELECT later.model, later.month,
       count(*) FILTER (earlier.content IS NULL) AS inserted_rows,
       count(*) FILTER (earlier.content <> later.content) AS updated_rows,
       count(*) FILTER (earlier.content = later.content) AS unchanged_rows,
       coalesce(sum(earlier.control), 0)::DECIMAL(22, 2) AS total_before,
       coalesce(sum(later.control), 0)::DECIMAL(22, 2) AS total_after
FROM later LEFT JOIN {{mart_rows}} AS earlier
    ON earlier.model = later.model AND earlier.month = later.month AND earlier.label IS NOT DISTINCT FROM later.label
GROUP BY ALL
