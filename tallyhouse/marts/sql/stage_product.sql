SELECT * EXCLUDE (ingested_ts) REPLACE (lower(channel) AS channel, lower(device) AS device, upper(country) AS country)
FROM product_events
WHERE customer_id IS NOT NULL
