SELECT 'failed' AS final_status,
       round_even(1000 * count(*) FILTER (invoices.final_status = 'failed') / nullif(count(*), 0), 0) / 1000 AS share
FROM invoices
