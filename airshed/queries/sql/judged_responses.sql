-- Every response with the reason it is of no use, if there is one.
SELECT *, CASE WHEN elapsed_ms > 15000 THEN 'timeout' WHEN http_status IS NULL THEN 'connection'
               WHEN http_status >= 400 THEN 'http_error' WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
               WHEN json_type(body) <> 'OBJECT' THEN 'bad_body' END AS error
FROM api_responses
