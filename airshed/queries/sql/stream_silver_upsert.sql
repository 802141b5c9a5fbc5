SELECT * EXCLUDE (message_id, sent_at, weather_code), message_id
FROM ${flat_feed}
WHERE city IS NOT NULL AND ingested_at IS NOT NULL AND temperature_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, ingested_at ORDER BY sent_at DESC, message_id DESC) = 1
