WITH parsed AS (
    SELECT customer_id, signup_date AS exported,
           CASE WHEN regexp_full_match(exported, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d.*)?')
                THEN TRY_CAST(exported[:10] AS DATE) END AS day
    FROM customers
)
SELECT customer_id, exported AS exported_signup_date,
       CASE WHEN day IS NULL OR day < DATE '2024-01-01' THEN DATE '2024-01-01'
            WHEN day > DATE '2024-12-31' THEN DATE '2024-12-31'
            ELSE day END AS signup_date
FROM parsed
