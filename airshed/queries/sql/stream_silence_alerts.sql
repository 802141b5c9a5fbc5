SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM bronze_feed))) - epoch_us(last_heard_at) AS silent_micros
FROM (
    SELECT city, country, sent_at AS last_heard_at, lead(sent_at) OVER (PARTITION BY city, country ORDER BY sent_at) AS resumed_at
    FROM (SELECT DISTINCT city, country, sent_at FROM bronze_feed WHERE city IS NOT NULL AND country IS NOT NULL)
)
WHERE silent_micros > 180 * 60e6
