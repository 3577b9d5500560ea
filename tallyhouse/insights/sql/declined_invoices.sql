WITH first_attempts AS (
    SELECT * FROM {{charge_events}}
    WHERE is_attempt
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) = 1
)
SELECT * FROM first_attempts JOIN {{invoice_outcomes}} USING (invoice_id) WHERE status = 'failed'
