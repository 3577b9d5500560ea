SELECT month, feature_name, count(*) AS feature_actions,
       count(DISTINCT user_id) AS feature_users, count(DISTINCT customer_id) AS feature_customers,
       active_customers, feature_customers / active_customers AS adoption_rate
FROM product_events JOIN {{engagement_trend}} ON month = date_trunc('month', timezone('UTC', event_ts))
WHERE event_name = 'feature_used'
GROUP BY month, feature_name, active_customers
