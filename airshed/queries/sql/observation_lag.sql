WITH observations AS (
    SELECT run_date, endpoint, ingested_at, doc ->> ('$.' || endpoint || '_raw.current.time') AS observed
    FROM ${flat_lines}
    JOIN (SELECT line_id, doc, unnest(['weather', 'air_quality']) AS endpoint FROM ${parsed_lines}) USING (line_id)
    WHERE ingested_at IS NOT NULL
)
SELECT run_date, endpoint, count(*) AS line_count, count(*) FILTER (lag IS NULL) AS untimed_count,
       count(*) FILTER (lag < 0) AS ahead_count, count(*) FILTER (lag > 10800000000) AS stale_count,
       max(lag) AS max_lag_micros
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(TRY_CAST(observed AS TIMESTAMPTZ)) AS lag FROM observations)
GROUP BY run_date, endpoint
