WITH months AS (
    SELECT month, paying_customers AS n, billed_usd::DOUBLE AS billed,
           (paid_first_time_usd + paid_after_retry_usd)::DECIMAL(22, 2) AS collected_usd,
           paid_first_time_usd::DOUBLE AS at_once, paid_after_retry_usd::DOUBLE AS retried
    FROM {{retry_revenue_split}} JOIN {{revenue_trend}} USING (month)
)
SELECT now.month, now.collected_usd, (now.collected_usd - was.collected_usd)::DECIMAL(22, 2) AS change_usd,
       if(was.billed <> 0, was.collected_usd * (now.n / was.n - 1), NULL) AS from_customers_usd,
       was.collected_usd * (now.billed / nullif(was.billed, 0) - now.n / was.n) AS from_spend_usd,
       now.at_once - was.at_once * now.billed / nullif(was.billed, 0) AS from_first_attempts_usd,
       now.retried - was.retried * now.billed / nullif(was.billed, 0) AS from_retries_usd
FROM months AS now LEFT JOIN months AS was ON was.month + INTERVAL 1 MONTH = now.month
