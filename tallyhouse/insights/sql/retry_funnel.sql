WITH kept AS (
    SELECT * FROM {{charge_events}}
    WHERE is_attempt
    QUALIFY row_number() OVER (PARTITION BY invoice_id, attempt_number ORDER BY event_ts, event_id) = 1
)
SELECT this.attempt_number, count(*) AS invoices,
       count(*) FILTER (this.status = 'succeeded') AS succeeded,
       count(*) FILTER (this.status = 'failed') AS failed,
       succeeded / invoices AS success_rate,
       count(retry.event_id) AS retried,
       avg(epoch_us(retry.event_ts) - epoch_us(this.event_ts)) / 3600e6 AS avg_hours_to_retry
FROM kept AS this
LEFT JOIN kept AS retry
       ON retry.invoice_id = if(this.status = 'failed', this.invoice_id, NULL)
      AND retry.attempt_number = this.attempt_number::BIGINT + 1
GROUP BY this.attempt_number
