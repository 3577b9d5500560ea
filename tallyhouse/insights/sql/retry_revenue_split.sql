WITH classed AS (
    SELECT month, usd,
           CASE WHEN paid_ts IS NOT NULL THEN if(max_attempts > 1, 'retried', 'first')
                WHEN first_failed_ts IS NOT NULL THEN 'lost'
                ELSE 'open' END AS class
    FROM {{billed_rows}} LEFT JOIN {{invoice_outcomes}} USING (invoice_id)
)
SELECT month, sum(usd)::DECIMAL(22, 2) AS billed_usd,
       sum(if(class = 'first', usd, 0))::DECIMAL(22, 2) AS paid_first_time_usd,
       sum(if(class = 'retried', usd, 0))::DECIMAL(22, 2) AS paid_after_retry_usd,
       sum(if(class = 'lost', usd, 0))::DECIMAL(22, 2) AS lost_usd,
       sum(if(class = 'open', usd, 0))::DECIMAL(22, 2) AS open_usd,
       paid_after_retry_usd::DOUBLE / nullif(billed_usd, 0) AS retry_share
FROM classed
GROUP BY month
