-- The rows of `readings` with the two signals of a single reading.
SELECT *,
       CASE WHEN us_aqi <= 50 THEN 'Good' WHEN us_aqi <= 100 THEN 'Moderate'
            WHEN us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN us_aqi <= 200 THEN 'Unhealthy'
            ELSE 'Very Unhealthy' END AS aqi_category,
       coalesce(temperature_c >= 40 OR temperature_c <= -20 OR (wind_speed_kmh >= 60 AND NOT isnan(wind_speed_kmh)), false)
           AS extreme_weather_flag
FROM readings
