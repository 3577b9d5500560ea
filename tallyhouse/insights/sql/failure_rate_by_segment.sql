WITH settled AS (
    SELECT bill.plan_id, upper(country) AS country, lower(channel) AS channel, customer_id,
           first_failed_ts IS NOT NULL AS failed
    FROM {{billed_rows}} AS bill JOIN {{invoice_outcomes}} USING (invoice_id) LEFT JOIN customers USING (customer_id)
    WHERE outcome <> 'open'
)
SELECT grouping(plan_id, country, channel)::INTEGER AS rollup_level, plan_id, country, channel,
       count(*) AS invoices, count(*) FILTER (failed) AS failed_invoices,
       count(DISTINCT customer_id) FILTER (failed) AS affected_customers,
       failed_invoices / invoices AS failure_rate
FROM settled
GROUP BY CUBE (plan_id, country, channel)
HAVING count(*) > 0
