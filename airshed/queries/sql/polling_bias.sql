WITH readings AS (
    SELECT *, date_trunc('hour', ingested_at) AS hour,
           CASE WHEN isfinite(precipitation_mm) AND precipitation_mm >= 0 THEN precipitation_mm END AS rain
    FROM ${dated_readings}
    WHERE ingested_at IS NOT NULL AND temperature_c BETWEEN -90 AND 60
), weighted AS (
    SELECT *, count(*) OVER same_hour AS polls, count(rain) OVER same_hour AS rain_polls
    FROM readings
    WINDOW same_hour AS (PARTITION BY city, country, ingestion_date, hour)
)
SELECT city, country, ingestion_date, count(*) AS reading_count, count(DISTINCT hour) AS hour_count,
       avg(temperature_c) AS temp_by_reading_c, sum(temperature_c / polls) / hour_count AS temp_by_hour_c,
       sum(rain) AS rain_by_reading_mm, sum(rain / rain_polls) AS rain_by_hour_mm
FROM weighted
GROUP BY city, country, ingestion_date
