-- Every model's rows as JSON documents, so that one clause per kind of check serves all of them.
WITH documents (model, document) AS MATERIALIZED (
    SELECT 'stage_billing', to_json(r) FROM {{stage_billing}} AS r
    UNION ALL SELECT 'stage_payments', to_json(r) FROM {{stage_payments}} AS r
    UNION ALL SELECT 'stage_product', to_json(r) FROM {{stage_product}} AS r
    UNION ALL SELECT 'revenue_monthly', to_json(r) FROM {{revenue_monthly}} AS r
    UNION ALL SELECT 'payment_reliability', to_json(r) FROM {{payment_reliability}} AS r
    UNION ALL SELECT 'payment_reliability_by_plan', to_json(r) FROM {{payment_reliability_by_plan}} AS r
    UNION ALL SELECT 'failure_reason_monthly', to_json(r) FROM {{failure_reason_monthly}} AS r
    UNION ALL SELECT 'engagement', to_json(r) FROM {{engagement}} AS r
    UNION ALL SELECT 'customer_360', to_json(r) FROM {{customer_360}} AS r
    UNION ALL SELECT 'failure_to_churn_signal', to_json(r) FROM {{failure_to_churn_signal}} AS r
), declared (model, key_columns, also_required, bounded) AS (VALUES
    ('stage_billing', ['event_id'], ['event_name', 'customer_id'], []),
    ('stage_payments', ['event_id'], ['invoice_id', 'attempt_number'], []),
    ('stage_product', ['event_id'], ['user_id'], []),
    ('revenue_monthly', ['month', 'plan_id'], [], []),
    ('payment_reliability', ['month'], [], ['failure_rate_pct', 'avg_attempts']),
    ('payment_reliability_by_plan', ['month', 'plan_id'], [], ['failure_rate_pct', 'avg_attempts']),
    ('failure_reason_monthly', ['month_start', 'failure_reason'],
     ['failed_invoices', 'total_invoices', 'failure_rate_pct'], ['failure_rate_pct']),
    ('engagement', ['month', 'customer_id'], [], []),
    ('customer_360', ['month', 'customer_id'], [], []),
    ('failure_to_churn_signal', ['month', 'customer_id'], [], [])
), repeated_keys AS (
    SELECT model
    FROM (SELECT model, json_extract_string(document, key_columns[1]) || '|'
                        || json_extract_string(document, key_columns[-1]) AS key
          FROM documents JOIN declared USING (model))
    GROUP BY model, key
    HAVING count(*) > 1
), results (model, check_name, target, failures) AS (
    SELECT model, 'not_null', target, count(*) FILTER (json_type(document, target) = 'NULL')
    FROM (SELECT model, unnest(key_columns || also_required) AS target FROM declared) LEFT JOIN documents USING (model)
    GROUP BY model, target
    UNION ALL
    SELECT model, if(model LIKE 'stage%', 'unique', 'grain_unique'), if(model LIKE 'stage%', 'event_id', 'grain'),
           (SELECT count(*) FROM repeated_keys WHERE repeated_keys.model = declared.model)
    FROM declared
    UNION ALL
    SELECT model, 'value_between', column_name, count(observed)
    FROM (SELECT model, unnest(bounded) AS column_name FROM declared)
    LEFT JOIN {{check_value_between}} USING (model, column_name)
    GROUP BY model, column_name
    UNION ALL
    SELECT 'revenue_monthly', 'not_flat', 'revenue_usd', count(*) FROM {{check_revenue_not_flat}}
    UNION ALL
    SELECT 'payment_reliability_by_plan', 'not_flat', 'failure_rate_pct', count(*) FROM {{check_failure_rate_not_flat}}
)
SELECT *, failures = 0 AS passed FROM results
