WITH codes AS (
    SELECT line.city, line.ingested_at, max(weather_code) AS weather_code
    FROM ${flat_lines} AS line JOIN (SELECT line_id, weather_code FROM ${parsed_lines}) USING (line_id)
    WHERE isfinite(weather_code)
    GROUP BY ALL
)
SELECT silver_history.*, weather_code FROM silver_history LEFT JOIN codes USING (city, ingested_at)
