SELECT failure_reason, count(*) AS invoices
FROM invoices
WHERE final_status = 'failed' AND failure_reason IS NOT NULL
GROUP BY failure_reason
ORDER BY count(*) DESC, failure_reason
LIMIT 10
