WITH readings AS (
    SELECT * FROM ${flat_feed}
    WHERE city IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL AND isfinite(weather_code)
    QUALIFY row_number() OVER (PARTITION BY city, country, ingested_at ORDER BY sent_at DESC, message_id DESC) = 1
)
SELECT city, country, ingestion_date, sum(n)::BIGINT AS reading_count,
       first(weather_code ORDER BY n DESC, weather_code DESC) AS prevailing_code, max(n) AS prevailing_count,
       max(weather_code) AS worst_code
FROM (SELECT city, country, ingestion_date, weather_code, count(*) AS n FROM readings GROUP BY ALL)
GROUP BY ALL
