SELECT city, country, hour_start,
       (count(fine) OVER last_day)::INT AS pm2_5_hours, CASE WHEN pm2_5_hours >= 18 THEN avg(fine) OVER last_day END AS pm2_5_24h,
       (count(coarse) OVER last_day)::INT AS pm10_hours, CASE WHEN pm10_hours >= 18 THEN avg(coarse) OVER last_day END AS pm10_24h
FROM (
    SELECT city, country, date_trunc('hour', ingested_at) AS hour_start,
           avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 >= 0) AS fine, avg(pm10) FILTER (isfinite(pm10) AND pm10 >= 0) AS coarse
    FROM ${timed_readings} GROUP BY ALL
)
WINDOW last_day AS (PARTITION BY city, country ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
