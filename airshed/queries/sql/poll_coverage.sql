WITH polled AS (
    SELECT DISTINCT city, country, ingested_at::DATE AS poll_date, hour(ingested_at) AS hour
    FROM silver_history WHERE ingested_at IS NOT NULL
), calendar AS (
    SELECT DISTINCT name AS city, country, unnest((SELECT list(DISTINCT poll_date) FROM polled)) AS poll_date
    FROM cities WHERE name IS NOT NULL AND country IS NOT NULL
)
SELECT city, country, poll_date, count(hour)::INT AS hours_covered,
       coalesce(greatest(max(gap_before), 23 - max(hour)), 24)::INT AS longest_gap_hours
FROM calendar LEFT JOIN (
    SELECT *, hour - 1 - lag(hour, 1, -1) OVER (PARTITION BY city, country, poll_date ORDER BY hour) AS gap_before FROM polled
) USING (city, country, poll_date)
GROUP BY city, country, poll_date
