SELECT run_id, latitude, longitude,
       min(response_id) FILTER (endpoint = 'weather') AS weather_response_id,
       min(response_id) FILTER (endpoint = 'air_quality') AS air_response_id,
       arg_min(body, response_id) FILTER (endpoint = 'weather') AS weather_body,
       arg_min(body, response_id) FILTER (endpoint = 'air_quality') AS air_body,
       CASE WHEN air_body IS NULL THEN 'weather_only' WHEN weather_body IS NULL THEN 'air_quality_only' ELSE 'paired' END AS status
FROM ${judged_responses}
WHERE error IS NULL AND endpoint IN ('weather', 'air_quality') AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY run_id, latitude, longitude
