WITH RECURSIVE readings AS (SELECT * FROM ${dated_readings} WHERE us_aqi BETWEEN 0 AND 500),
days AS (SELECT * FROM ${placed_days} WHERE round(mean_aqi, 9) >= 100.5),
links AS MATERIALIZED ${nearby_days},
reach AS (
    SELECT id, id AS origin FROM days WHERE id NOT IN (SELECT id FROM links WHERE other_id < id)
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (id)
)
SELECT member.city, member.country, member.ingestion_date, head.ingestion_date AS event_date, head.city AS event_city,
       head.country AS event_country, count(*) OVER (PARTITION BY origin) AS event_size,
       max(member.ingestion_date) OVER (PARTITION BY origin) AS event_last_date
FROM (SELECT id, min(origin) AS origin FROM reach GROUP BY id)
JOIN days AS member USING (id)
JOIN days AS head ON head.id = origin
