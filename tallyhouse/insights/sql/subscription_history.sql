WITH settings AS (
    SELECT subscription_id, event_ts AS valid_from, customer_id,
           list_position(['subscription_created', 'plan_changed', 'subscription_cancelled'], event_name) AS kind,
           if(kind = 3, 'cancelled', 'active') AS state,
           upper([plan_id, new_plan_id, NULL][kind]) AS plan
    FROM billing_events
    WHERE subscription_id IS NOT NULL AND kind > 0
    QUALIFY row_number() OVER (PARTITION BY subscription_id, event_ts ORDER BY kind DESC, event_id DESC) = 1
), openings AS (
    FROM settings
    QUALIFY [state, plan] IS DISTINCT FROM lag([state, plan]) OVER (PARTITION BY subscription_id ORDER BY valid_from)
)
SELECT subscription_id, valid_from,
       lead(valid_from) OVER (PARTITION BY subscription_id ORDER BY valid_from) AS valid_to,
       customer_id, state, plan AS plan_id
FROM openings
