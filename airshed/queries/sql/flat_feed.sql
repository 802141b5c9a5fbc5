-- Every message of the feed, once, as a Silver row with its weather code.
SELECT DISTINCT message_id, sent_at, city, country, latitude, longitude, instant AS ingested_at,
       CASE WHEN instant IS NOT NULL THEN TRY_CAST(left(trim(stamp, ' '), 10) AS DATE) END AS ingestion_date,
       weather_raw.current.temperature_2m AS temperature_c, weather_raw.current.relative_humidity_2m AS humidity_pct,
       weather_raw.current.wind_speed_10m AS wind_speed_kmh, weather_raw.current.precipitation AS precipitation_mm,
       air_quality_raw.current.pm2_5 AS pm2_5, air_quality_raw.current.pm10 AS pm10,
       air_quality_raw.current.us_aqi AS us_aqi, weather_raw.current.weather_code AS weather_code
FROM (
    SELECT * RENAME (ingested_at AS stamp),
           CASE WHEN trim(ingested_at, ' ') SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
                THEN TRY_CAST(trim(ingested_at, ' ') AS TIMESTAMPTZ) END AS instant
    FROM bronze_feed
)
