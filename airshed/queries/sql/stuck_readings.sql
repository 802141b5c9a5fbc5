WITH states AS (
    SELECT city, country, ingested_at, temperature_c, nullif(humidity_pct, 'NaN') AS humidity,
           nullif(wind_speed_kmh, 'NaN') AS wind
    FROM ${timed_readings}
    WHERE isfinite(temperature_c)
    QUALIFY row_number() OVER (
        PARTITION BY city, country, ingested_at ORDER BY temperature_c, humidity NULLS FIRST, wind NULLS FIRST) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY city, country ORDER BY ingested_at)
              - row_number() OVER (PARTITION BY city, country, temperature_c, humidity, wind ORDER BY ingested_at) AS run
    FROM states
)
SELECT city, country, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS reading_count,
       temperature_c, humidity AS humidity_pct, wind AS wind_speed_kmh
FROM runs
GROUP BY city, country, temperature_c, humidity, wind, run
HAVING reading_count >= 3 AND last_at > first_at + INTERVAL 180 MINUTE
