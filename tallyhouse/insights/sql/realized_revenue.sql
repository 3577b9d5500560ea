WITH classed AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month, upper(plan_id) AS plan_id, coalesce(amount_usd, 0) AS usd,
           CASE WHEN lower(final_status) = 'failed' THEN 'failed'
                WHEN chargeback_flag = 1 THEN 'chargeback'
                WHEN refund_flag = 1 THEN 'refunded'
                ELSE 'realized' END AS class
    FROM (SELECT DISTINCT * FROM invoices)
)
SELECT month, plan_id, count(*) AS invoices, sum(usd)::DECIMAL(22, 2) AS billed_usd,
       sum(if(class = 'failed', usd, 0))::DECIMAL(22, 2) AS failed_usd,
       sum(if(class = 'chargeback', usd, 0))::DECIMAL(22, 2) AS chargeback_usd,
       sum(if(class = 'refunded', usd, 0))::DECIMAL(22, 2) AS refunded_usd,
       sum(if(class = 'realized', usd, 0))::DECIMAL(22, 2) AS realized_usd,
       (billed_usd - realized_usd)::DOUBLE / nullif(billed_usd, 0) AS leakage_rate
FROM classed
GROUP BY month, plan_id
