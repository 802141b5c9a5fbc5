WITH instants AS (
    SELECT city, country, ingested_at, min(us_aqi) FILTER (us_aqi BETWEEN 0 AND 500) AS aqi
    FROM ${timed_readings} GROUP BY ALL
)
SELECT gap.city, gap.country, gap.ingested_at, max(known.ingested_at) AS source_at,
       arg_max(known.aqi, known.ingested_at) AS filled_us_aqi
FROM (SELECT * FROM instants WHERE aqi IS NULL) AS gap
LEFT JOIN (SELECT * FROM instants WHERE aqi IS NOT NULL) AS known
    ON gap.city = known.city AND gap.country = known.country
    AND epoch_us(gap.ingested_at) - epoch_us(known.ingested_at) BETWEEN 1 AND 180 * 60e6
GROUP BY ALL
