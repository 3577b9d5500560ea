WITH receivables AS (
    SELECT timezone('UTC', event_ts)::DATE AS created, timezone('UTC', paid_ts)::DATE AS paid,
           coalesce(amount_usd, 0) AS amount
    FROM {{issued_invoices}} LEFT JOIN {{invoice_outcomes}} USING (invoice_id)
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(created)), max(created), INTERVAL 1 MONTH))::DATE AS month
    FROM receivables
)
SELECT month,
       CASE WHEN last_day(month) - created <= 30 THEN '0-30' WHEN last_day(month) - created <= 60 THEN '31-60'
            WHEN last_day(month) - created <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       count(*) AS open_invoices, sum(amount)::DECIMAL(22, 2) AS open_usd,
       sum(if(paid IS NULL, 0, amount))::DECIMAL(22, 2) AS paid_later_usd
FROM months JOIN receivables ON created <= last_day(month) AND coalesce(paid > last_day(month), true)
GROUP BY ALL
