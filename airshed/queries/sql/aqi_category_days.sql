WITH days AS (
    SELECT city, country, ingestion_date,
           CASE WHEN avg_us_aqi <= 50 THEN 1 WHEN avg_us_aqi <= 100 THEN 2 WHEN avg_us_aqi <= 150 THEN 3
                WHEN avg_us_aqi <= 200 THEN 4 WHEN avg_us_aqi > 200 THEN 5 END AS band
    FROM ${plausible_days}
)
SELECT city, country, date_trunc('month', ingestion_date)::DATE AS month_start,
       count(*) FILTER (band = 1) AS good_days, count(*) FILTER (band = 2) AS moderate_days,
       count(*) FILTER (band = 3) AS sensitive_days, count(*) FILTER (band = 4) AS unhealthy_days,
       count(*) FILTER (band = 5) AS very_unhealthy_days, count(*) FILTER (band IS NULL) AS unknown_days,
       count(*) FILTER (band > band_before) AS worsened_days
FROM days
LEFT JOIN (SELECT city, country, ingestion_date + 1 AS ingestion_date, band AS band_before FROM days)
    USING (city, country, ingestion_date)
GROUP BY ALL
