SELECT column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (
    SELECT 'plan_id' AS column_name, plan_id AS value FROM customers
    UNION ALL SELECT 'channel', channel FROM customers
    UNION ALL SELECT 'user_role', user_role FROM app_users
)
WHERE value IS NOT NULL
GROUP BY column_name, value
