SELECT city, country, bool_or(is_entry) AS registered, count(*) FILTER (NOT is_entry) AS reading_count,
       max(ingested_at) AS newest_at, epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(newest_at) AS age_micros,
       CASE WHEN age_micros IS NULL THEN 'never' WHEN age_micros <= 180 * 60e6 THEN 'fresh' ELSE 'stale' END AS status
FROM (SELECT city, country, ingested_at, false AS is_entry FROM silver_history
      UNION ALL SELECT name, country, NULL, true FROM cities)
WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY city, country
