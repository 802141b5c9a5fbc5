-- Silver after all cycles, with the run that added each row and the row's faults.
WITH unchecked AS (
    SELECT * FROM ${polled_readings}
    WHERE temperature_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, ingested_at
        ORDER BY run_id, temperature_c, humidity_pct NULLS FIRST, wind_speed_kmh NULLS FIRST,
                 precipitation_mm NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, us_aqi NULLS FIRST,
                 country, latitude, longitude
    ) = 1
)
SELECT * FROM ${readings_with_faults}
