WITH instants AS (
    SELECT city, country, ingested_at, min([latitude, longitude]) AS place
    FROM ${timed_readings} WHERE isfinite(latitude) AND isfinite(longitude)
    GROUP BY ALL
), changes AS (
    SELECT * FROM instants QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY city, country ORDER BY ingested_at)
)
SELECT city, country, (row_number() OVER versions)::INT AS version_number, place[1] AS latitude, place[2] AS longitude,
       ingested_at AS valid_from, lead(ingested_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY city, country ORDER BY ingested_at)
