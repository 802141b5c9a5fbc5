WITH compared AS (
    SELECT city, country, us_aqi, floor(least(pm2_5, 500.4) * 10) AS tenths, floor(least(pm10, 604)) AS whole, round(greatest(
        CASE WHEN tenths <= 120 THEN tenths * 50 / 120
             WHEN tenths <= 354 THEN 51 + (tenths - 121) * 49 / 233
             WHEN tenths <= 554 THEN 101 + (tenths - 355) * 49 / 199
             WHEN tenths <= 1504 THEN 151 + (tenths - 555) * 49 / 949
             WHEN tenths <= 2504 THEN 201 + (tenths - 1505) * 99 / 999
             WHEN tenths <= 3504 THEN 301 + (tenths - 2505) * 99 / 999
             ELSE 401 + (tenths - 3505) * 99 / 1499 END,
        CASE WHEN whole <= 54 THEN whole * 50 / 54
             WHEN whole <= 154 THEN 51 + (whole - 55) * 49 / 99
             WHEN whole <= 254 THEN 101 + (whole - 155) * 49 / 99
             WHEN whole <= 354 THEN 151 + (whole - 255) * 49 / 99
             WHEN whole <= 424 THEN 201 + (whole - 355) * 99 / 69
             WHEN whole <= 504 THEN 301 + (whole - 425) * 99 / 79
             ELSE 401 + (whole - 505) END
    )) AS implied
    FROM silver_history
    WHERE city IS NOT NULL AND country IS NOT NULL AND us_aqi BETWEEN 0 AND 500
      AND isfinite(pm2_5) AND pm2_5 >= 0 AND isfinite(pm10) AND pm10 >= 0
)
SELECT city, country, count(*) AS reading_count, avg(us_aqi - implied) AS mean_difference,
       max(abs(us_aqi - implied)) AS largest_difference,
       count(*) FILTER (len(list_filter([50, 100, 150, 200], lambda bound: us_aqi <= bound AND implied > bound)) > 0)
           AS understated_count
FROM compared
GROUP BY city, country
