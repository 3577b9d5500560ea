SELECT * EXCLUDE (strict_payload) FROM {{valid_deliveries}}
