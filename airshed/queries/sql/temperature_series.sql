-- Each city's lowest plausible temperature at each instant, with the readings before and after.
SELECT *, lag(ingested_at) OVER series AS previous_at, lag(temperature_c) OVER series AS previous_c,
       lead(ingested_at) OVER series AS next_at, lead(temperature_c) OVER series AS next_c
FROM (
    SELECT city, country, ingested_at, min(temperature_c) AS temperature_c
    FROM ${timed_readings} WHERE temperature_c BETWEEN -90 AND 60
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY city, country ORDER BY ingested_at)
