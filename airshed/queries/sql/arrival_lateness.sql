SELECT country, ingested_at::DATE AS poll_date, count(*) AS message_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 180 * 60e6) AS late_count,
       count(*) FILTER (sent_at::DATE > ingested_at::DATE) AS after_day_count,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_micros, max(delay) AS max_delay_micros
FROM (SELECT *, epoch_us(sent_at) - epoch_us(ingested_at) AS delay FROM ${flat_feed} WHERE ingested_at IS NOT NULL)
GROUP BY country, poll_date
