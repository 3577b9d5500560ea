SELECT (SELECT coalesce(sum(usd), 0)::DECIMAL(22, 2) FROM {{billed_rows}}) AS total_revenue_usd,
       (SELECT count(DISTINCT customer_id) FROM {{billed_rows}}) AS paying_customers,
       (SELECT 100 * sum(failed_invoices) / sum(invoices) FROM {{payment_reliability}}) AS payment_failure_rate_pct,
       (SELECT avg(max_attempts) FROM {{invoice_outcomes}}) AS avg_payment_attempts,
       (SELECT 100 * count(DISTINCT customer_id) FILTER (cancel_intents > 0) / nullif(count(DISTINCT customer_id), 0)
        FROM {{customer_months}}) AS cancel_intent_rate_pct
