WITH readings AS (
    SELECT city, country, ingested_at, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, us_aqi
    FROM ${flat_feed}
    WHERE city IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL AND temperature_c BETWEEN -90 AND 60
    QUALIFY row_number() OVER (PARTITION BY city, country ORDER BY ingested_at DESC, sent_at DESC, message_id DESC) = 1
)
SELECT * FROM ${classified_readings}
