WITH cells AS (
    SELECT column_name, 'floating' AS kind, value IS NULL OR isnan(value) AS missing, value, NULL::BIGINT AS micros
    FROM silver_history UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        latitude, longitude, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, pm2_5, pm10, us_aqi))
    UNION ALL SELECT 'city', 'string', city IS NULL, NULL, NULL FROM silver_history
    UNION ALL SELECT 'country', 'string', country IS NULL, NULL, NULL FROM silver_history
    UNION ALL SELECT 'ingested_at', 'datetime64', ingested_at IS NULL, NULL, epoch_us(ingested_at) FROM silver_history
    UNION ALL SELECT 'ingestion_date', 'date', ingestion_date IS NULL, NULL, epoch_us(ingestion_date) FROM silver_history
), measured AS (
    SELECT rule_id, any_value(kind) AS kind, count(*) FILTER (missing) AS missing_count,
           count(*) FILTER (NOT missing AND (value < low OR value > high)) AS outside_count,
           epoch_us(TIMESTAMPTZ '2026-03-29 02:00:00+00') - max(micros) AS age
    FROM quality_rules JOIN cells USING (column_name)
    GROUP BY rule_id
)
SELECT rule_id, rule_set, check_name,
       CASE WHEN check_name = 'completeness' THEN missing_count
            WHEN check_name = 'value_ranges' AND kind = 'floating' THEN outside_count
            WHEN check_name = 'freshness' AND threshold IS NOT NULL THEN age
            WHEN check_name = 'row_count' AND threshold IS NOT NULL THEN row_count
       END AS observed,
       coalesce(CASE check_name
            WHEN 'completeness' THEN observed = 0 WHEN 'value_ranges' THEN kind IS NULL OR observed = 0
            WHEN 'schema' THEN contains(kind, expected_kind) WHEN 'freshness' THEN observed <= threshold::HUGEINT * 60000000
            WHEN 'row_count' THEN observed >= threshold
       END, false) AS passed,
       NOT (check_name = 'freshness' AND kind IS NOT NULL) AS blocking
FROM (SELECT *, (SELECT count(*) FROM silver_history) AS row_count FROM quality_rules)
LEFT JOIN measured USING (rule_id)
