-- Every Bronze line with the declared fields, and whether it is one valid JSON object.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(envelope) THEN CASE WHEN json_type(envelope) = 'OBJECT' THEN envelope END END AS doc
    FROM bronze_lines
), extracted AS (
    SELECT *, list_transform(
        json_extract(doc, [
            '$.latitude', '$.longitude', '$.weather_raw.current.temperature_2m',
            '$.weather_raw.current.relative_humidity_2m', '$.weather_raw.current.wind_speed_10m',
            '$.weather_raw.current.precipitation', '$.weather_raw.current.weather_code',
            '$.air_quality_raw.current.pm2_5', '$.air_quality_raw.current.pm10', '$.air_quality_raw.current.us_aqi'
        ]),
        lambda v: CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(v AS DOUBLE) END
    ) AS n
    FROM documents
)
SELECT line_id, run_date, envelope, doc, doc IS NOT NULL AS readable,
       doc ->> '$.city' AS city, doc ->> '$.country' AS country, n[1] AS latitude, n[2] AS longitude,
       doc ->> '$.ingested_at' AS ingested_at,
       n[3] AS temperature_2m, n[4] AS relative_humidity_2m, n[5] AS wind_speed_10m, n[6] AS precipitation,
       n[7] AS weather_code, n[8] AS pm2_5, n[9] AS pm10, n[10] AS us_aqi
FROM extracted
