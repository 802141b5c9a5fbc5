-- Gold for the rows of `readings`, in whole millionths so that rounding is exact.
WITH millionths AS (
    SELECT city, country, ingestion_date,
           CAST(TRY_CAST(CAST(COLUMNS(['temperature_c', 'humidity_pct', 'wind_speed_kmh', 'precipitation_mm', 'us_aqi'])
                              AS VARCHAR) AS DECIMAL(18, 6)) * 1000000::DECIMAL(20, 0) AS HUGEINT)
    FROM readings
), totals AS (
    SELECT city, country, ingestion_date, count(*) AS reading_count,
           list_transform(
               [[sum(temperature_c), count(temperature_c) * 100000], [max(temperature_c), 100000],
                [min(temperature_c), 100000], [sum(humidity_pct), count(humidity_pct) * 100000],
                [sum(wind_speed_kmh), count(wind_speed_kmh) * 100000], [sum(precipitation_mm), 100000],
                [sum(us_aqi), count(us_aqi) * 1000000]],
               lambda ratio: CAST(sign(ratio[1]) * ((2 * abs(ratio[1]) + ratio[2]) // (2 * ratio[2])) AS DOUBLE)
           ) AS rounded
    FROM millionths
    GROUP BY city, country, ingestion_date
)
SELECT city, country, ingestion_date,
       rounded[1] / 10 AS avg_temp_c, rounded[2] / 10 AS max_temp_c, rounded[3] / 10 AS min_temp_c,
       rounded[4] / 10 AS avg_humidity_pct, rounded[5] / 10 AS avg_wind_speed_kmh,
       rounded[6] / 10 AS total_precipitation_mm, rounded[7] AS avg_us_aqi, reading_count,
       CASE WHEN avg_us_aqi <= 50 THEN 'Good' WHEN avg_us_aqi <= 100 THEN 'Moderate'
            WHEN avg_us_aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN avg_us_aqi <= 200 THEN 'Unhealthy'
            ELSE 'Very Unhealthy' END AS aqi_category,
       max_temp_c >= 40 OR min_temp_c <= -20 OR avg_wind_speed_kmh >= 60 AS extreme_weather_flag
FROM totals
