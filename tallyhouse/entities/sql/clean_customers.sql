-- NaN is recognised by its text, because DuckDB trusts Parquet statistics, which leave NaN out.
SELECT customer_id, country, channel, clamped.signup_date,
       CASE WHEN upper(plan_id) IN ('PRO', 'PRO ') THEN 'PRO'
            WHEN upper(plan_id) IN ('TEAM', 'TEAM ') THEN 'TEAM'
            ELSE 'BASIC' END AS plan_id,
       round_even(least(greatest(if(team_size::TEXT <> 'nan', team_size, 3), 1), 200), 0)::INTEGER AS team_size,
       industry, device_preference,
       round_even(least(greatest(if(engagement_score::TEXT <> 'nan', engagement_score, 50), 0), 100), 0)::INTEGER
           AS engagement_score,
       round_even(least(greatest(if(churn_propensity::TEXT <> 'nan', churn_propensity, 0.25), 0.02), 0.75), 4)
           AS churn_propensity
FROM customers JOIN {{clamp_signup_dates}} AS clamped USING (customer_id)
