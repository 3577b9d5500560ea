WITH months AS {{customer_months}}, outcomes AS (
    SELECT month, revenue_usd,
           floor(5 * coalesce(churn_propensity, 0.25)) AS band,
           (SELECT first(gateway_reason ORDER BY event_ts, event_id) FROM {{charge_events}} AS charge
            WHERE is_failure AND charge.customer_id = now.customer_id AND charge.month = now.month) AS failure_reason,
           (NOT EXISTS (FROM months AS later WHERE later.customer_id = now.customer_id AND later.invoice_events > 0
                        AND datediff('month', now.month, later.month) IN (1, 2)))::INTEGER AS churned,
           (EXISTS (FROM months AS later WHERE later.customer_id = now.customer_id AND later.cancel_intents > 0
                    AND datediff('month', now.month, later.month) IN (0, 1)))::INTEGER AS showed_intent
    FROM months AS now LEFT JOIN {{clean_customers}} USING (customer_id)
    WHERE invoice_events > 0 AND month + INTERVAL 2 MONTH <= (SELECT max(month) FROM months WHERE invoice_events > 0)
), peers AS (
    SELECT month, band, count(*) AS peer_months, avg(churned) AS churn, avg(showed_intent) AS intent
    FROM outcomes
    WHERE failure_reason IS NULL
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY month, band, failure_reason) AS alike,
           list_sum([pow(1 - churn, age) FOR age IN range(12)]) AS further_months
    FROM outcomes JOIN peers USING (month, band)
    WHERE failure_reason IS NOT NULL
), excess AS (
    SELECT failure_reason, count(*) AS n, avg(churned) AS churn_rate, avg(churn) AS peer_churn_rate,
           sum(churned - churn) AS leavers, sum(churn * (1 - churn) * (1 + alike / peer_months)) AS variance,
           sum(showed_intent - intent) AS intents, sum((churned - churn) * revenue_usd * further_months) AS future
    FROM compared
    GROUP BY failure_reason
), losses AS (
    SELECT failure_reason, count(DISTINCT invoice_id) AS lost, sum(usd) AS usd FROM {{lost_rows}} GROUP BY ALL
)
SELECT failure_reason, coalesce(lost, 0) AS lost_invoices, coalesce(usd, 0)::DECIMAL(22, 2) AS lost_usd,
       coalesce(n, 0) AS observed_customer_months, churn_rate, peer_churn_rate,
       coalesce(leavers, 0) AS churn_avoided, sqrt(coalesce(variance, 0)) AS churn_avoided_stderr,
       coalesce(intents, 0) AS cancel_intents_avoided,
       lost_usd::DOUBLE AS recovered_usd, coalesce(future, 0) AS future_revenue_kept_usd,
       recovered_usd + future_revenue_kept_usd AS total_impact_usd
FROM losses FULL JOIN excess USING (failure_reason)
