WITH marts AS (
    SELECT 'payment_reliability' AS model, 'all' AS segment, * FROM {{payment_reliability}}
    UNION ALL BY NAME
    SELECT 'payment_reliability_by_plan' AS model, plan_id AS segment, * FROM {{payment_reliability_by_plan}}
    UNION ALL BY NAME
    SELECT 'failure_reason_monthly' AS model, failure_reason AS segment, month_start AS month, *
    FROM {{failure_reason_monthly}}
)
SELECT model, 'failure_rate_pct' AS column_name, month, segment, failure_rate_pct AS observed
FROM marts WHERE failure_rate_pct NOT BETWEEN 0 AND 0.2
UNION ALL
SELECT model, 'avg_attempts', month, segment, avg_attempts::DOUBLE
FROM marts WHERE avg_attempts NOT BETWEEN 1 AND 5
