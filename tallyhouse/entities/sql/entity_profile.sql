SELECT 'row_count' AS section, table_name AS label, row_count::DOUBLE AS figure FROM {{profile_row_counts}}
UNION ALL
SELECT 'plan_mix', plan_id, round_even(1000 * count(*) / (SELECT count(plan_id) FROM customers), 0) / 1000
FROM customers WHERE plan_id IS NOT NULL GROUP BY plan_id
UNION ALL
SELECT 'channel_mix', channel, round_even(1000 * count(*) / (SELECT count(channel) FROM customers), 0) / 1000
FROM customers WHERE channel IS NOT NULL GROUP BY channel
UNION ALL SELECT 'role_mix', value, share FROM {{profile_category_mix}} WHERE column_name = 'user_role'
UNION ALL SELECT 'failure_rate', * FROM {{profile_failure_rate}}
UNION ALL SELECT 'top_failure_reasons', * FROM {{top_failure_reasons}}
UNION ALL SELECT 'amount_by_plan', * FROM {{profile_amount_by_plan}}
