SELECT week_start, CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END AS grain,
       country, city, count(*) AS reading_count, count(DISTINCT (country, city)) AS city_count,
       avg(temperature_c) AS avg_temp_c, min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c,
       avg(us_aqi) FILTER (us_aqi BETWEEN 0 AND 500) AS avg_us_aqi
FROM (SELECT *, date_trunc('week', ingestion_date)::DATE AS week_start FROM ${dated_readings})
WHERE temperature_c BETWEEN -90 AND 60
GROUP BY week_start, ROLLUP (country, city)
