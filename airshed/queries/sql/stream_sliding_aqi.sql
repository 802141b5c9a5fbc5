-- A window stands in for the date, so that the daily summary supplies the exact mean and its category.
WITH readings AS (
    SELECT *, date_trunc('hour', ingested_at) - to_hours(unnest([0, 1, 2])) AS ingestion_date,
           0 AS temperature_c, 0 AS humidity_pct, 0 AS wind_speed_kmh, 0 AS precipitation_mm
    FROM (SELECT DISTINCT city, country, ingested_at, us_aqi FROM ${flat_feed})
    WHERE city IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL AND us_aqi BETWEEN 0 AND 500
)
SELECT city, country, ingestion_date AS window_start, reading_count, max_us_aqi, avg_us_aqi, aqi_category
FROM ${summary_of_readings}
JOIN (SELECT city, country, ingestion_date, max(us_aqi) AS max_us_aqi FROM readings GROUP BY ALL)
    USING (city, country, ingestion_date)
