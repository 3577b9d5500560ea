SELECT month, customer_id, sessions, feature_actions, CAST(cancel_intents > 0 AS INTEGER) AS has_cancel_intent
FROM {{customer_months}}
WHERE sessions > 0 OR feature_actions > 0
