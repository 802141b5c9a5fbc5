SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_ms, times[(95 * len(times) + 99) // 100] AS p95_ms
FROM (
    SELECT run_id, endpoint, count(*) AS response_count, count(*) FILTER (error = 'timeout') AS timeouts,
           count(*) FILTER (error = 'connection') AS connection_errors,
           count(*) FILTER (error = 'http_error') AS http_errors, count(*) FILTER (error = 'bad_body') AS bad_bodies,
           count(*) FILTER (error IS NULL) AS good_responses,
           list(elapsed_ms ORDER BY elapsed_ms) FILTER (error IS NULL) AS times
    FROM ${judged_responses}
    GROUP BY run_id, endpoint
)
