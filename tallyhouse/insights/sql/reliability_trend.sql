SELECT now.month, now.failure_rate_pct, now.avg_attempts,
       now.failure_rate_pct - earlier.failure_rate_pct AS failure_rate_change,
       (now.avg_attempts - earlier.avg_attempts)::DECIMAL(10, 2) AS avg_attempts_change
FROM {{payment_reliability}} AS now
LEFT JOIN {{payment_reliability}} AS earlier ON earlier.month + INTERVAL 1 MONTH = now.month
