WITH invoices AS (
    SELECT invoice_id,
           count(*) FILTER (is_attempt) AS attempt_events,
           count(*) FILTER (NOT is_attempt) AS terminal_events,
           list_sort(list(DISTINCT attempt_number) FILTER (is_attempt)) AS numbers,
           max(event_ts) FILTER (is_attempt) > min(event_ts) FILTER (NOT is_attempt) AS attempted_late,
           count(DISTINCT payment_id) AS payment_ids
    FROM {{charge_events}}
    GROUP BY invoice_id
), judged AS (
    SELECT invoice_id,
           unnest([
               CASE WHEN terminal_events = 0 THEN 'no_terminal' END,
               CASE WHEN attempt_events = 0 THEN 'no_attempt' END,
               CASE WHEN terminal_events > 1 THEN 'several_terminals' END,
               CASE WHEN numbers <> generate_series(1, len(numbers)) THEN 'attempt_gap' END,
               CASE WHEN attempted_late THEN 'attempt_after_terminal' END,
               CASE WHEN payment_ids > 1 THEN 'several_payment_ids' END
           ]) AS violation,
           attempt_events, terminal_events
    FROM invoices
)
SELECT * FROM judged WHERE violation IS NOT NULL
