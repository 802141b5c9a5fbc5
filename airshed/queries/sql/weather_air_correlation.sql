SELECT city, country, factor, count(*) AS pair_count,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT pm2_5) > 1 THEN corr(value, pm2_5) END AS correlation
FROM (
    SELECT * FROM silver_history
    WHERE city IS NOT NULL AND country IS NOT NULL AND temperature_c BETWEEN -90 AND 60 AND isfinite(pm2_5)
) UNPIVOT (value FOR factor IN (temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm))
WHERE isfinite(value)
GROUP BY ALL
