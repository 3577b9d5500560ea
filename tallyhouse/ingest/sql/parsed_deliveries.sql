-- All deliveries, with each checked value parsed beside its text; a parsed value is null if the text is malformed.
-- DuckDB's JSON check lets NaN, Infinity and trailing commas through, so those are looked for outside of strings.
WITH deliveries AS (
    SELECT 'billing_events' AS log_name, * FROM billing_inbox
    UNION ALL BY NAME SELECT 'payment_events' AS log_name, * FROM payment_inbox
    UNION ALL BY NAME SELECT 'product_events' AS log_name, * FROM product_inbox
), split AS (
    SELECT *,
           regexp_extract(trim(event_ts, ' '),
                          '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-][\d:]+)?$',
                          ['minute', 'seconds', 'zone']) AS clock,
           regexp_replace(raw_payload, '"([^"\\]|\\.)*"', '""', 'g') AS bare
    FROM deliveries
)
SELECT * EXCLUDE (clock, bare),
       TRY_CAST(clock.minute || if(clock.seconds = '', ':00', clock.seconds) || if(clock.zone = '', 'Z', clock.zone)
                AS TIMESTAMPTZ) AS parsed_ts,
       if(regexp_full_match(event_version, ' *[+-]?\d+ *'), TRY_CAST(event_version AS INTEGER), NULL) AS parsed_version,
       if(regexp_full_match(attempt_number, ' *[+-]?\d+ *'), TRY_CAST(attempt_number AS INTEGER), NULL)
           AS parsed_attempt,
       if(regexp_full_match(amount_usd, ' *[+-]?[\d.]+ *'), TRY_CAST(amount_usd AS DECIMAL(12, 2)), NULL)
           AS parsed_amount,
       CASE WHEN json_valid(raw_payload) AND NOT regexp_matches(bare, '(?i)nan|inf|,\s*[\]}]')
            THEN raw_payload END AS strict_payload,
       CASE WHEN strict_payload IS NOT NULL THEN raw_payload
            WHEN json_valid(raw_payload) AND regexp_full_match(bare, '\{[^\[\]{}I]*[^\[\]{}I,]\}')
            THEN regexp_replace(raw_payload, '("\s*:\s*)NaN(\s*[,}])', '\1null\2', 'g') END AS repaired_payload
FROM split
