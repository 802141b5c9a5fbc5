-- The rows of `unchecked` whose run has no invalid row, classified and ranked by heat.
WITH readings AS (SELECT * FROM ${readings_with_faults} QUALIFY bool_and(is_valid) OVER (PARTITION BY run_id))
SELECT run_id, city, country, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, us_aqi, aqi_category,
       extreme_weather_flag, rank() OVER (PARTITION BY run_id ORDER BY temperature_c DESC) AS heat_rank
FROM ${classified_readings}
