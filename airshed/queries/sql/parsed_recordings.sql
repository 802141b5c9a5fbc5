-- Every recording with its fields, and whether it is one valid JSON object.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS doc
    FROM recordings
    WHERE ends_with(file_name, '.json')
), extracted AS (
    SELECT *, list_transform(
        json_extract(doc, [
            '$.latitude', '$.longitude', '$.weather_raw.current.temperature_2m',
            '$.weather_raw.current.relative_humidity_2m', '$.weather_raw.current.wind_speed_10m',
            '$.weather_raw.current.precipitation', '$.air_quality_raw.current.us_aqi'
        ]),
        lambda v: CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(v AS DOUBLE) END
    ) AS n
    FROM documents
)
SELECT file_name, doc IS NOT NULL AS readable, regexp_replace(doc, '[\r\n]\s*', '', 'g') AS envelope,
       doc ->> '$.city' AS city, doc ->> '$.country' AS country, n[1] AS latitude, n[2] AS longitude,
       doc ->> '$.ingested_at' AS ingested_at, n[3] AS temperature_c, n[4] AS humidity_pct, n[5] AS wind_speed_kmh,
       n[6] AS precipitation_mm, n[7] AS us_aqi
FROM extracted
