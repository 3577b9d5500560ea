FROM (
    SELECT 'revenue_monthly', month, plan_id, revenue_usd, mart::VARCHAR
    FROM {{revenue_monthly}} AS mart
    UNION ALL
    SELECT 'payment_reliability', month, NULL, invoices, mart::VARCHAR
    FROM {{payment_reliability}} AS mart
    UNION ALL
    SELECT 'payment_reliability_by_plan', month, plan_id, invoices, mart::VARCHAR
    FROM {{payment_reliability_by_plan}} AS mart
    UNION ALL
    SELECT 'failure_reason_monthly', month_start, failure_reason, failed_invoices, mart::VARCHAR
    FROM {{failure_reason_monthly}} AS mart
    UNION ALL
    SELECT 'engagement', month, customer_id, sessions, mart::VARCHAR
    FROM {{engagement}} AS mart
    UNION ALL
    SELECT 'customer_360', month, customer_id, revenue_usd, mart::VARCHAR
    FROM {{customer_360}} AS mart
    UNION ALL
    SELECT 'failure_to_churn_signal', month, customer_id, failed_invoices, mart::VARCHAR
    FROM {{failure_to_churn_signal}} AS mart
) AS mart_rows (model, month, label, control, content)
