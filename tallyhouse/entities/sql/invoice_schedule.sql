WITH steps AS (
    SELECT *, unnest(range(12))::INTEGER AS step FROM (SELECT DISTINCT * FROM subscriptions)
)
SELECT 'INV-' || md5(concat_ws('|', strlen(subscription_id), strlen(step::VARCHAR), subscription_id, step))
           AS invoice_id,
       subscription_id, step, customer_id,
       date_trunc('month', date_trunc('month', start_date)::DATE + 30 * step)::DATE AS invoice_date,
       customers.plan_id, country, channel,
       coalesce(price_usd, 29.00)::DECIMAL(12, 2) AS amount_usd
FROM steps
JOIN customers USING (customer_id)
LEFT JOIN plan_prices ON plan_prices.plan_id = customers.plan_id
WHERE invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
