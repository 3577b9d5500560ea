-- NaN is recognised by its text, because DuckDB trusts Parquet statistics, which leave NaN out.
SELECT * EXCLUDE (failed) REPLACE (
    round_even(least(greatest(if(attempts::TEXT <> 'nan', attempts, 1), 1), 4), 0)::INTEGER AS attempts,
    if(failed, 'failed', 'succeeded') AS final_status,
    if(failed, coalesce(failure_reason, 'unknown'), NULL) AS failure_reason,
    if(failed, 0, coalesce(refund_flag, 0)) AS refund_flag,
    if(failed, 0, coalesce(chargeback_flag, 0)) AS chargeback_flag
)
FROM (SELECT *, lower(final_status) = 'failed' AS failed FROM invoices)
