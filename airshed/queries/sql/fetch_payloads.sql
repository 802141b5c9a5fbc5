WITH first_answers AS (
    SELECT * FROM ${judged_responses}
    QUALIFY row_number() OVER (PARTITION BY run_id, endpoint, latitude, longitude ORDER BY response_id) = 1
), requests AS (
    SELECT *, unnest(['weather', 'air_quality']) AS endpoint
    FROM (SELECT *, unnest((SELECT list(run_id) FROM poll_runs)) AS run_id FROM cities)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT run_id, entry_id, endpoint, CASE WHEN first_answers.error IS NULL THEN body END AS payload,
       CASE WHEN response_id IS NULL THEN 'no_response' ELSE first_answers.error END AS error
FROM requests LEFT JOIN first_answers USING (run_id, endpoint, latitude, longitude)
