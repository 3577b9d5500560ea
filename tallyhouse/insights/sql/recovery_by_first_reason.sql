SELECT if(trim(failure_reason, ' ') <> '', lower(trim(failure_reason, ' ')), 'unknown') AS first_reason,
       count(*) AS declined_invoices, count(paid_ts) AS recovered_invoices, count(paid_ts) / count(*) AS recovery_rate,
       sum(amount_usd)::DECIMAL(22, 2) AS declined_usd,
       sum(if(paid_ts IS NULL, 0, amount_usd))::DECIMAL(22, 2) AS recovered_usd,
       median((epoch_us(paid_ts) - epoch_us(event_ts)) / 3600e6) AS median_hours_to_recover
FROM {{declined_invoices}}
GROUP BY first_reason
