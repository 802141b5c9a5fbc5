WITH readings AS (SELECT * FROM ${dated_readings} WHERE temperature_c BETWEEN -90 AND 60),
nodes AS (
    SELECT *, unnest(range(-360, 360)) / 2 AS node_longitude
    FROM (SELECT *, (round(north * 2)::INT + unnest([-1, 0, 1])) / 2 AS node_latitude FROM ${placed_days})
    WHERE abs(node_latitude) <= 89.5
), distances AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(node_latitude - north) / 2) ** 2
        + cos(radians(north)) * cos(radians(node_latitude)) * sin(radians(node_longitude - east) / 2) ** 2
    ))) AS km
    FROM nodes
)
SELECT ingestion_date, node_latitude, node_longitude, count(*) AS city_count,
       sum(mean_temp_c / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature_c
FROM distances WHERE km <= 50
GROUP BY ALL
