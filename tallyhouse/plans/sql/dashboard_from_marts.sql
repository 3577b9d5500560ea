WITH reports (report, month, label, measures, figures) AS (
    SELECT 'executive_kpis', NULL::DATE, NULL::VARCHAR,
           ['total_revenue_usd', 'paying_customers', 'payment_failure_rate_pct',
            'avg_payment_attempts', 'cancel_intent_rate_pct'],
           [total_revenue_usd, paying_customers, payment_failure_rate_pct,
            avg_payment_attempts, cancel_intent_rate_pct]::DOUBLE[]
    FROM {{executive_kpis}}
    UNION ALL
    SELECT 'revenue_trend', month, NULL,
           ['revenue_usd', 'growth_rate'],
           [revenue_usd, growth_rate]::DOUBLE[]
    FROM {{revenue_trend}}
    UNION ALL
    SELECT 'revenue_by_plan', month, plan_id,
           ['revenue_usd', 'revenue_share'],
           [revenue_usd, revenue_share]::DOUBLE[]
    FROM {{revenue_by_plan}}
    UNION ALL
    SELECT 'reliability_trend', month, NULL,
           ['failure_rate_pct', 'avg_attempts'],
           [failure_rate_pct, avg_attempts]::DOUBLE[]
    FROM {{reliability_trend}}
    UNION ALL
    SELECT 'failure_rate_by_plan', NULL, plan_id,
           ['failure_rate'],
           [failure_rate]::DOUBLE[]
    FROM {{failure_rate_by_plan}}
    UNION ALL
    SELECT 'failure_reason_breakdown', NULL, failure_reason,
           ['failed_invoices', 'failure_share'],
           [failed_invoices, failure_share]::DOUBLE[]
    FROM {{failure_reason_breakdown}}
    UNION ALL
    SELECT 'engagement_trend', month, NULL,
           ['active_customers', 'sessions', 'feature_actions'],
           [active_customers, sessions, feature_actions]::DOUBLE[]
    FROM {{engagement_trend}}
    UNION ALL
    SELECT 'highest_risk_customers', NULL, customer_id,
           ['risk_rank'],
           [risk_rank]::DOUBLE[]
    FROM {{highest_risk_customers}}
    UNION ALL
    SELECT 'recoverable_revenue', month, plan_id,
           ['recoverable_usd'],
           [recoverable_usd]::DOUBLE[]
    FROM {{recoverable_revenue}}
    UNION ALL
    SELECT 'customer_risk_segments', month, risk_segment, ['customers'], [count(*)]::DOUBLE[]
    FROM {{customer_risk_segments}}
    GROUP BY month, risk_segment
)
SELECT report, month, label, unnest(measures) AS measure, unnest(figures) AS figure
FROM reports
