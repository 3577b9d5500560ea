WITH entries AS (
    SELECT plan_id, event_ts AS entry_ts,
           (SELECT min(intent.event_ts) FROM product_events AS intent
            WHERE intent.event_name = 'cancel_intent' AND intent.customer_id = entry.customer_id
              AND intent.event_ts >= entry.event_ts) AS exit_ts
    FROM {{stage_billing}} AS entry
    WHERE event_name = 'subscription_created'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) = 1
), ended AS (
    SELECT *, coalesce(exit_ts, (SELECT max(event_ts) FROM {{all_events}} WHERE log_name <> 'payment_events')) AS end_ts
    FROM entries
), spells AS (
    SELECT *, (timezone('UTC', end_ts)::DATE - timezone('UTC', entry_ts)::DATE)::INTEGER AS days FROM ended
), steps AS (
    SELECT plan_id, days AS tenure_days,
           (SELECT count(*) FROM spells AS other
            WHERE other.plan_id IS NOT DISTINCT FROM spells.plan_id AND other.days >= spells.days) AS at_risk,
           count(*) AS exits
    FROM spells
    WHERE exit_ts IS NOT NULL
    GROUP BY plan_id, days
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY plan_id ORDER BY tenure_days) AS survival FROM steps
