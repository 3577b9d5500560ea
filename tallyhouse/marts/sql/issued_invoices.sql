SELECT *
FROM {{billed_rows}}
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_ts, event_id) = 1
