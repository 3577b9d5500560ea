WITH changes AS (
    SELECT date_trunc('month', timezone('UTC', event_ts))::DATE AS month, customer_id,
           upper(old_plan_id) AS old_plan, upper(new_plan_id) AS new_plan,
           (SELECT price_usd FROM plan_prices WHERE plan_prices.plan_id = upper(new_plan_id))
           - (SELECT price_usd FROM plan_prices WHERE plan_prices.plan_id = upper(old_plan_id)) AS step
    FROM billing_events
    WHERE event_name = 'plan_changed'
)
SELECT month, old_plan AS old_plan_id, new_plan AS new_plan_id,
       count(*) AS changes, count(DISTINCT customer_id) AS customers,
       coalesce(['downgrade', 'level', 'upgrade'][2 + sign(min(step))], 'unpriced') AS direction,
       sum(step)::DECIMAL(22, 2) AS list_price_change_usd
FROM changes
GROUP BY month, old_plan, new_plan
