WITH days AS (
    SELECT timezone('UTC', event_ts)::DATE AS attempt_date,
           count(*) AS attempts, count(*) FILTER (status = 'failed') AS failed_attempts
    FROM {{charge_events}}
    WHERE is_attempt AND attempt_number = 1
    GROUP BY ALL
), based AS (
    SELECT *, (SELECT sum(failed_attempts) / sum(attempts) FROM days AS earlier
               WHERE days.attempt_date - earlier.attempt_date BETWEEN 1 AND 28) AS p
    FROM days
)
SELECT attempt_date, attempts, failed_attempts, p AS baseline_rate,
       if(p > 0 AND p < 1, round((failed_attempts - attempts * p) / sqrt(attempts * p * (1 - p)), 6), NULL) AS z_score,
       coalesce(z_score > 3, false) AS is_spike
FROM based
