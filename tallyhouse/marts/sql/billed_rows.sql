SELECT *, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, coalesce(amount_usd, 0) AS usd
FROM {{stage_billing}}
WHERE event_name = 'invoice_created'
