-- Each city-day of `readings`, numbered in order, at its smallest position, with its mean values.
SELECT *, row_number() OVER (ORDER BY ingestion_date, city, country) AS id
FROM (
    SELECT city, country, ingestion_date, min([latitude, longitude])[1] AS north, min([latitude, longitude])[2] AS east,
           avg(temperature_c) AS mean_temp_c, avg(us_aqi) FILTER (us_aqi BETWEEN 0 AND 500) AS mean_aqi
    FROM readings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY city, country, ingestion_date
)
