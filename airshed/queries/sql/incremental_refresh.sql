WITH unchecked AS (
    SELECT * FROM ${flat_lines}
    WHERE temperature_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY city, ingested_at
        ORDER BY run_date, temperature_c, humidity_pct NULLS FIRST, wind_speed_kmh NULLS FIRST,
                 precipitation_mm NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, us_aqi NULLS FIRST,
                 country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, ingestion_date NULLS FIRST
    ) = 1
), readings AS (SELECT * FROM ${readings_with_faults} WHERE is_valid)
SELECT * FROM ${summary_of_readings}
