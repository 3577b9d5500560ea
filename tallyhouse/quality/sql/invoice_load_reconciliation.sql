WITH filed AS (
    SELECT DISTINCT invoice_id, amount_usd AS file_amount_usd, true AS in_file FROM invoices
), logged AS (
    SELECT invoice_id, count(*) AS n, sum(amount_usd)::DECIMAL(22, 2) AS log_amount_usd
    FROM {{billed_rows}}
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id,
       CASE WHEN n IS NULL THEN 'not_in_log'
            WHEN in_file IS NULL THEN 'not_in_file'
            WHEN n > 1 THEN 'logged_repeatedly'
            WHEN file_amount_usd IS DISTINCT FROM log_amount_usd THEN 'amount_differs' END AS finding,
       coalesce(n, 0) AS log_rows, file_amount_usd, log_amount_usd
FROM filed FULL JOIN logged USING (invoice_id)
WHERE finding IS NOT NULL
