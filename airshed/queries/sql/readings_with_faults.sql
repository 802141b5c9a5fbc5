-- The rows of `unchecked`, each with lists of its missing and its out-of-range cells.
SELECT *,
       list_filter([
           CASE WHEN city IS NULL THEN 'missing_city' END,
           CASE WHEN country IS NULL THEN 'missing_country' END,
           CASE WHEN ingested_at IS NULL THEN 'missing_ingested_at' END,
           CASE WHEN temperature_c IS NULL OR isnan(temperature_c) THEN 'missing_temperature_c' END
       ], lambda fault: fault IS NOT NULL) AS missing,
       list_filter([
           CASE WHEN NOT isnan(temperature_c) AND temperature_c NOT BETWEEN -90 AND 60 THEN 'range_temperature_c' END,
           CASE WHEN NOT isnan(humidity_pct) AND humidity_pct NOT BETWEEN 0 AND 100 THEN 'range_humidity_pct' END,
           CASE WHEN NOT isnan(us_aqi) AND us_aqi NOT BETWEEN 0 AND 500 THEN 'range_us_aqi' END
       ], lambda fault: fault IS NOT NULL) AS out_of_range,
       len(missing) + len(out_of_range) = 0 AS is_valid
FROM unchecked
