-- NaN is recognised by its text, because DuckDB trusts Parquet statistics, which leave NaN out.
SELECT nullif(COLUMNS('^(customer_id|country|channel|signup_date|plan_id)$'), '') AS "\1",
       if(team_size::TEXT = 'nan', NULL, team_size) AS team_size,
       nullif(COLUMNS('^(industry|device_preference)$'), '') AS "\1",
       if(engagement_score::TEXT = 'nan', NULL, engagement_score) AS engagement_score,
       if(churn_propensity::TEXT = 'nan', NULL, churn_propensity) AS churn_propensity
FROM main.customers
