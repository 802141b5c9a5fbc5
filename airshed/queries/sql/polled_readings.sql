-- Every entry's outcome in every run, with the measurements of those that landed.
WITH answers AS (
    SELECT run_id, entry_id, max(payload) FILTER (endpoint = 'weather') AS weather,
           max(payload) FILTER (endpoint = 'air_quality') AS air
    FROM ${fetch_payloads}
    GROUP BY run_id, entry_id
), attempts AS (
    SELECT *,
           CASE WHEN name IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'bad_entry'
                WHEN weather IS NULL THEN 'weather_failed' WHEN air IS NULL THEN 'air_quality_failed'
                ELSE 'landed' END AS outcome,
           CASE WHEN outcome = 'landed' THEN list_transform(
               json_extract(weather, ['$.current.temperature_2m', '$.current.relative_humidity_2m',
                                      '$.current.wind_speed_10m', '$.current.precipitation'])
               || json_extract(air, ['$.current.pm2_5', '$.current.pm10', '$.current.us_aqi']),
               lambda v: CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(v AS DOUBLE) END
           ) END AS n
    FROM (SELECT *, unnest((SELECT list(run_id) FROM poll_runs)) AS run_id FROM cities)
    JOIN poll_runs USING (run_id)
    LEFT JOIN answers USING (run_id, entry_id)
)
SELECT run_id, entry_id, outcome, name AS city, country, latitude, longitude, started_at AS ingested_at,
       started_at::DATE AS ingestion_date, n[1] AS temperature_c, n[2] AS humidity_pct, n[3] AS wind_speed_kmh,
       n[4] AS precipitation_mm, n[5] AS pm2_5, n[6] AS pm10, n[7] AS us_aqi
FROM attempts
