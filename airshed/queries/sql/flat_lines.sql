-- Every Bronze line as a Silver row.
SELECT line_id, run_date, readable, city, country, latitude, longitude, instant AS ingested_at,
       CASE WHEN instant IS NOT NULL THEN TRY_CAST(left(trim(stamp, ' '), 10) AS DATE) END AS ingestion_date,
       temperature_2m AS temperature_c, relative_humidity_2m AS humidity_pct, wind_speed_10m AS wind_speed_kmh,
       precipitation AS precipitation_mm, pm2_5, pm10, us_aqi
FROM (
    SELECT * RENAME (ingested_at AS stamp),
           CASE WHEN trim(ingested_at, ' ') SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
                THEN TRY_CAST(trim(ingested_at, ' ') AS TIMESTAMPTZ) END AS instant
    FROM ${parsed_lines}
)
