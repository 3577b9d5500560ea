WITH numbered AS (
    SELECT customer_id, printf('CUST-%06d', row_number() OVER (ORDER BY customer_id)) AS new_id FROM customers
)
SELECT 'customer' AS entity, customer_id AS old_id, new_id FROM numbered
UNION ALL
SELECT 'user', user_id,
       printf('%s-U%03d', new_id, row_number() OVER (PARTITION BY new_id ORDER BY created_date NULLS LAST, user_id))
FROM (SELECT DISTINCT * FROM app_users) JOIN numbered USING (customer_id)
