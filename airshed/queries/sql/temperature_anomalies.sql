SELECT *, CASE WHEN baseline_std_c >= 0.001 THEN (mean_temp_c - baseline_mean_c) / baseline_std_c END AS z_score
FROM (
    SELECT *, (count(*) OVER baseline)::INT AS baseline_days,
           CASE WHEN baseline_days >= 7 THEN avg(mean_temp_c) OVER baseline END AS baseline_mean_c,
           CASE WHEN baseline_days >= 7 THEN stddev_samp(mean_temp_c) OVER baseline END AS baseline_std_c
    FROM (
        SELECT city, country, ingestion_date, avg(temperature_c) AS mean_temp_c
        FROM ${dated_readings} WHERE temperature_c BETWEEN -90 AND 60
        GROUP BY ALL
    )
    WINDOW baseline AS (
        PARTITION BY city, country ORDER BY ingestion_date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
