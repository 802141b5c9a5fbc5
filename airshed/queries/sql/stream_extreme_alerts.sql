WITH instants AS (
    SELECT city, country, ingested_at, max(temperature_c) AS highest, min(temperature_c) AS lowest,
           max(wind_speed_kmh) FILTER (isfinite(wind_speed_kmh)) AS wind,
           lag(ingested_at) OVER (PARTITION BY city, country ORDER BY ingested_at) AS previous_at
    FROM ${flat_feed}
    WHERE city IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL AND temperature_c BETWEEN -90 AND 60
      AND (temperature_c >= 40 OR temperature_c <= -20 OR (isfinite(wind_speed_kmh) AND wind_speed_kmh >= 60))
    GROUP BY city, country, ingested_at
)
SELECT city, country, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS reading_count,
       max(highest) AS max_temp_c, min(lowest) AS min_temp_c, max(wind) AS max_wind_kmh
FROM (
    SELECT *, count(*) FILTER (ingested_at > previous_at + INTERVAL 180 MINUTE)
              OVER (PARTITION BY city, country ORDER BY ingested_at) AS episode
    FROM instants
)
GROUP BY city, country, episode
