-- The default checks on the history, without their freely worded details.
WITH measured AS (
    SELECT count(*) AS n, coalesce(sum(len(missing)), 0)::BIGINT AS missing,
           coalesce(sum(len(out_of_range)), 0)::BIGINT AS out_of_range,
           epoch_us(TIMESTAMPTZ '2026-03-29 00:00:00+00') - epoch_us(max(ingested_at)) AS age
    FROM ${history_with_faults}
), checks (check_name, passed, blocking, observed) AS (
    SELECT 'completeness', missing = 0, true, missing FROM measured
    UNION ALL SELECT 'schema', true, true, 0
    UNION ALL SELECT 'value_ranges', out_of_range = 0, true, out_of_range FROM measured
    UNION ALL SELECT 'freshness', coalesce(age <= 180 * 60e6, false), n = 0, age FROM measured
    UNION ALL SELECT 'row_count', n >= 1, true, n FROM measured
)
SELECT check_name, passed, blocking,
       CASE WHEN passed THEN 'PASS' WHEN blocking THEN 'FAIL (blocking)' ELSE 'WARN' END AS status, observed
FROM checks
