WITH RECURSIVE readings AS ${dated_readings},
days AS ${placed_days},
links AS MATERIALIZED (SELECT * FROM ${nearby_days} WHERE same_date),
states AS (
    SELECT id, mean_aqi AS value, 0 AS filled_in, NULL::BIGINT AS sources, 0 AS step FROM days
    UNION ALL
    SELECT own.id, coalesce(own.value, avg(other.value)),
           CASE WHEN own.value IS NULL THEN own.step + 1 ELSE own.filled_in END,
           CASE WHEN own.value IS NULL THEN count(other.value) ELSE own.sources END, own.step + 1
    FROM states AS own LEFT JOIN links USING (id) LEFT JOIN states AS other ON other.id = other_id
    GROUP BY own.id, own.value, own.filled_in, own.sources, own.step
    QUALIFY bool_or(own.value IS NULL AND count(other.value) > 0) OVER ()
)
SELECT city, country, ingestion_date, value AS filled_us_aqi, filled_in AS fill_round, sources AS source_count
FROM days LEFT JOIN (SELECT * FROM states WHERE value IS NOT NULL AND filled_in = step) USING (id)
WHERE mean_aqi IS NULL
