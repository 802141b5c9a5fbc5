WITH RECURSIVE steps AS (
    SELECT city, country, count(*) AS total, list(temperature_c) AS kept, 0 AS step
    FROM silver_history WHERE city IS NOT NULL AND country IS NOT NULL AND isfinite(temperature_c)
    GROUP BY city, country
    UNION ALL
    SELECT city, country, total, staying, step + 1
    FROM (
        SELECT *, list_filter(kept, lambda value: abs(value - mean) - 3 * deviation <= 0.000001) AS staying
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM steps)
    )
    WHERE len(staying) < len(kept)
)
SELECT city, country, len(kept) AS kept_count, total - len(kept) AS discarded_count, list_avg(kept) AS mean_c,
       list_stddev_pop(kept) AS std_c, list_min(kept) AS low_c, list_max(kept) AS high_c, step AS round_count
FROM steps
QUALIFY step = max(step) OVER (PARTITION BY city, country)
