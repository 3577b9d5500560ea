SELECT month, customer_id, revenue_usd,
       success_events AS succeeded_invoices,
       failure_events AS failed_invoices,
       CAST(round(10000 * failure_events / nullif(success_events + failure_events, 0)) / 100 AS DECIMAL(5, 2))
           AS payment_failure_rate_pct,
       CAST(coalesce(round(100 * attempt_number_sum / nullif(attempt_events, 0)) / 100, 1) AS DECIMAL(10, 2))
           AS avg_attempt_number,
       sessions, feature_actions,
       CAST(cancel_intents > 0 AS INTEGER) AS has_cancel_intent
FROM {{customer_months}}
