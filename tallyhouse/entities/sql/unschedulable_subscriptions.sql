SELECT DISTINCT subscription_id, customer_id,
       start_date IS NULL AS lacks_start_date,
       customer_id NOT IN (SELECT customer_id FROM customers) AS lacks_customer
FROM subscriptions
WHERE start_date IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)
