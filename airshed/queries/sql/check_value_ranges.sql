WITH rules (column_name, low, high) AS (
    VALUES ('temperature_c', -90::DOUBLE, 60::DOUBLE), ('humidity_pct', 0, 100), ('us_aqi', 0, 500)
), cells AS (
    SELECT city, column_name, value
    FROM silver_history UNPIVOT (value FOR column_name IN (temperature_c, humidity_pct, us_aqi))
    WHERE NOT isnan(value)
)
SELECT column_name, low, high, count(*) FILTER (value < low) AS below_count, count(*) FILTER (value > high) AS above_count,
       below_count + above_count = 0 AS passed,
       coalesce(list(city ORDER BY city) FILTER (city IS NOT NULL AND value NOT BETWEEN low AND high), [])[:5] AS example_cities
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY column_name, low, high
