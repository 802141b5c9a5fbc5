WITH readings AS (SELECT * FROM ${dated_readings} WHERE temperature_c BETWEEN -90 AND 60),
extreme_days AS (
    SELECT *, ingestion_date - 1 IS DISTINCT FROM lag(ingestion_date) OVER (PARTITION BY city, country ORDER BY ingestion_date)
              AS starts
    FROM ${summary_of_readings} WHERE extreme_weather_flag
)
SELECT city, country, first_date, max(ingestion_date) AS last_date, count(*) AS day_count,
       count(*) FILTER (highest >= 40) AS hot_days, count(*) FILTER (lowest <= -20) AS cold_days,
       count(*) FILTER (avg_wind_speed_kmh >= 60) AS windy_days, max(highest) AS max_temp_c, min(lowest) AS min_temp_c
FROM (
    SELECT * RENAME (max_temp_c AS highest, min_temp_c AS lowest),
           max(ingestion_date) FILTER (starts) OVER (PARTITION BY city, country ORDER BY ingestion_date) AS first_date
    FROM extreme_days
)
GROUP BY ALL
