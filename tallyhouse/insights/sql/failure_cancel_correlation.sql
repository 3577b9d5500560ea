-- Phi is Pearson's correlation of the two flags.
SELECT count(*) FILTER (has_failure = 1 AND has_cancel_intent = 1) AS both_months,
       count(*) FILTER (has_failure = 1 AND has_cancel_intent = 0) AS failure_only_months,
       count(*) FILTER (has_failure = 0 AND has_cancel_intent = 1) AS cancel_only_months,
       count(*) FILTER (has_failure = 0 AND has_cancel_intent = 0) AS neither_months,
       nullif(corr(has_failure, has_cancel_intent), 'NaN') AS phi
FROM {{customer_risk_segments}}
