WITH traced AS (
    SELECT line_id, count(stored.temperature_c) > 0 AS has_key,
           bool_or([stored.temperature_c, stored.humidity_pct, stored.wind_speed_kmh, stored.precipitation_mm,
                    stored.pm2_5, stored.pm10, stored.us_aqi]
                   IS NOT DISTINCT FROM [kept.temperature_c, kept.humidity_pct, kept.wind_speed_kmh, kept.precipitation_mm,
                                         kept.pm2_5, kept.pm10, kept.us_aqi]) AS has_values
    FROM ${kept_lines} AS kept
    LEFT JOIN silver_history AS stored
        ON kept.city IS NOT DISTINCT FROM stored.city AND kept.ingested_at IS NOT DISTINCT FROM stored.ingested_at
    GROUP BY line_id
)
SELECT run_date, count(*) AS line_count, count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND temperature_c IS NULL) AS no_temperature,
       count(*) FILTER (temperature_c IS NOT NULL AND has_key IS NULL) AS repeated,
       count(*) FILTER (NOT has_key) AS not_stored, count(*) FILTER (has_key AND NOT has_values) AS stored_differently,
       count(*) FILTER (has_values) AS stored_alike
FROM ${flat_lines} LEFT JOIN traced USING (line_id)
GROUP BY run_date
