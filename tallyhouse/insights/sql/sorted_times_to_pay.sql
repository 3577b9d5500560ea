SELECT month, plan_id, list_sort(list((epoch_us(paid_ts) - epoch_us(event_ts)) / 3600e6)) AS hours
FROM {{issued_invoices}} JOIN {{invoice_outcomes}} USING (invoice_id)
WHERE paid_ts IS NOT NULL
GROUP BY ALL
