SELECT month, count(*) AS active_customers,
       sum(mart.sessions)::BIGINT AS sessions, sum(mart.feature_actions)::BIGINT AS feature_actions,
       avg(mart.sessions) AS sessions_per_customer, count(*) FILTER (has_cancel_intent = 1) AS cancel_intent_customers
FROM {{engagement}} AS mart
GROUP BY month
