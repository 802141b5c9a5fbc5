WITH columns AS (
    SELECT city, ingested_at, place, name
    FROM (
        SELECT city, ingested_at, unnest(range(11)) AS place,
               unnest(['country', 'latitude', 'longitude', 'ingestion_date', 'temperature_c', 'humidity_pct',
                       'wind_speed_kmh', 'precipitation_mm', 'pm2_5', 'pm10', 'us_aqi']) AS name,
               unnest([country, NULL, NULL, ingestion_date::VARCHAR]) AS text,
               unnest([NULL, latitude, longitude, NULL, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm,
                       pm2_5, pm10, us_aqi]) AS number
        FROM silver_history
    )
    GROUP BY ALL
    HAVING count(DISTINCT {'text': text, 'number': number}) > 1
)
SELECT city, ingested_at, count(*) AS row_count, count(DISTINCT silver_history) AS version_count, differing_columns
FROM silver_history
JOIN (SELECT city, ingested_at, string_agg(name, ',' ORDER BY place) AS differing_columns FROM columns GROUP BY ALL)
    USING (city, ingested_at)
GROUP BY city, ingested_at, differing_columns
