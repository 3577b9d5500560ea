SELECT month, customer_id,
       (failure_events > 0)::INTEGER AS has_failure, (cancel_intents > 0)::INTEGER AS has_cancel_intent,
       ['low', 'medium', 'high'][1 + has_failure + has_cancel_intent] AS risk_segment, revenue_usd
FROM {{customer_months}}
