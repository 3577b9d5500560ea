WITH months AS {{customer_months}}, pairs AS (
    SELECT now.failure_events > 0 AS had_failure, now.sessions, coalesce(later.sessions, 0) AS next_sessions
    FROM months AS now
    LEFT JOIN months AS later ON later.customer_id = now.customer_id AND later.month = now.month + INTERVAL 1 MONTH
    WHERE now.month < (SELECT max(month) FROM months)
)
SELECT had_failure, count(*) AS customer_months, avg(sessions) AS avg_sessions, avg(next_sessions) AS avg_next_sessions,
       avg(next_sessions - sessions) AS avg_session_change, avg((next_sessions < sessions)::INTEGER) AS decline_share
FROM pairs
GROUP BY had_failure
