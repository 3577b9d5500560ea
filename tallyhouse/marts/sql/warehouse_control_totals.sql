SELECT model, row_count, CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS control_total
FROM (
    SELECT 'stage_billing', count(*), sum(amount_usd) FROM {{stage_billing}}
    UNION ALL SELECT 'stage_payments', count(*), sum(amount_usd) FROM {{stage_payments}}
    UNION ALL SELECT 'stage_product', count(*), sum(event_version)::BIGINT FROM {{stage_product}}
    UNION ALL SELECT 'revenue_monthly', count(*), sum(revenue_usd) FROM {{revenue_monthly}}
    UNION ALL SELECT 'payment_reliability', count(*), sum(invoices)::BIGINT FROM {{payment_reliability}}
    UNION ALL SELECT 'payment_reliability_by_plan', count(*), sum(invoices)::BIGINT FROM {{payment_reliability_by_plan}}
    UNION ALL SELECT 'failure_reason_monthly', count(*), sum(failed_invoices)::BIGINT FROM {{failure_reason_monthly}}
    UNION ALL SELECT 'engagement', count(*), sum(sessions)::BIGINT FROM {{engagement}}
    UNION ALL SELECT 'customer_360', count(*), sum(revenue_usd) FROM {{customer_360}}
    UNION ALL SELECT 'failure_to_churn_signal', count(*), sum(failed_invoices)::BIGINT FROM {{failure_to_churn_signal}}
) AS models (model, row_count, total)
