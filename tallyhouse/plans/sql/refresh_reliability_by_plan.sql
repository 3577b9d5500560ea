WITH first_build AS (
    WITH billing_events AS (FROM main.billing_events WHERE ingested_ts < TIMESTAMPTZ '2024-12-01 00:00:00Z'),
         payment_events AS (FROM main.payment_events WHERE ingested_ts < TIMESTAMPTZ '2024-12-01 00:00:00Z')
    SELECT * FROM {{payment_reliability_by_plan}}
)
SELECT now.*,
       CASE WHEN old.month IS NULL THEN 'inserted'
            WHEN (old.invoices, old.succeeded_invoices, old.failed_invoices, old.avg_attempts) IS DISTINCT FROM
                 (now.invoices, now.succeeded_invoices, now.failed_invoices, now.avg_attempts) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM {{payment_reliability_by_plan}} AS now
LEFT JOIN first_build AS old ON old.month = now.month AND old.plan_id = now.plan_id
