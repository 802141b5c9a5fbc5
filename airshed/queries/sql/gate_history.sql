WITH judged AS (
    SELECT run.run_id, silver.run_id AS added_by, city, unnest([
        {check_name: 'completeness', column_name: 'city', broken: city IS NULL},
        {check_name: 'completeness', column_name: 'country', broken: country IS NULL},
        {check_name: 'completeness', column_name: 'ingested_at', broken: ingested_at IS NULL},
        {check_name: 'completeness', column_name: 'temperature_c', broken: isnan(temperature_c)},
        {check_name: 'value_ranges', column_name: 'temperature_c',
         broken: temperature_c NOT BETWEEN -90 AND 60 AND NOT isnan(temperature_c)},
        {check_name: 'value_ranges', column_name: 'humidity_pct',
         broken: humidity_pct NOT BETWEEN 0 AND 100 AND NOT isnan(humidity_pct)},
        {check_name: 'value_ranges', column_name: 'us_aqi', broken: us_aqi NOT BETWEEN 0 AND 500 AND NOT isnan(us_aqi)}
    ], recursive := true)
    FROM poll_runs AS run
    LEFT JOIN ${cycled_readings} AS silver ON (silver.ingested_at, silver.run_id) <= (run.started_at, run.run_id)
), counted AS (
    SELECT run_id, check_name, column_name, count(added_by) AS silver_rows,
           count(added_by) FILTER (broken) AS violation_count,
           count(*) FILTER (broken AND added_by = run_id) AS new_count,
           coalesce(list_sort(list(city) FILTER (broken AND city IS NOT NULL)), [])[:5] AS example_cities
    FROM judged
    GROUP BY ALL
)
SELECT *, silver_rows = 0 OR max(violation_count) OVER (PARTITION BY run_id) > 0 AS blocked FROM counted
