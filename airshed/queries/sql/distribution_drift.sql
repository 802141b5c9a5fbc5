WITH cells AS (
    SELECT ingestion_date AS day, column_name, value, unnest(range(8))::INT AS days_later
    FROM silver_history UNPIVOT (value FOR column_name IN (
        temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi))
    WHERE ingestion_date IS NOT NULL AND isfinite(value)
), counts AS (
    SELECT day + days_later AS ingestion_date, column_name, value,
           count(*) FILTER (days_later = 0) AS own, count(*) FILTER (days_later > 0) AS baseline
    FROM cells GROUP BY ALL
), steps AS (
    SELECT ingestion_date, column_name,
           (sum(own) OVER compared)::BIGINT AS value_count, (sum(baseline) OVER compared)::BIGINT AS baseline_count,
           sum(own) OVER (compared ORDER BY value) AS own_so_far,
           sum(baseline) OVER (compared ORDER BY value) AS baseline_so_far
    FROM counts
    WINDOW compared AS (PARTITION BY ingestion_date, column_name)
)
SELECT ingestion_date, column_name, value_count, baseline_count,
       max(abs(own_so_far / value_count - baseline_so_far / baseline_count)) AS distance
FROM steps WHERE value_count > 0 AND baseline_count > 0
GROUP BY ALL
