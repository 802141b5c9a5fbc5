-- Each rule set's statuses, without its freely worded summary.
SELECT rule_set,
       ['PASS', 'WARN', 'FAIL (blocking)'][coalesce(COLUMNS('.*_status'), 1)], worst = 1 AS passed, worst = 3 AS blocked
FROM (
    SELECT rule_set, max(level) FILTER (check_name = 'completeness') AS completeness_status,
           max(level) FILTER (check_name = 'schema') AS schema_status,
           max(level) FILTER (check_name = 'value_ranges') AS value_ranges_status,
           max(level) FILTER (check_name = 'freshness') AS freshness_status,
           max(level) FILTER (check_name = 'row_count') AS row_count_status,
           greatest(1, completeness_status, schema_status, value_ranges_status, freshness_status, row_count_status) AS worst
    FROM (SELECT *, CASE WHEN passed THEN 1 WHEN NOT blocking THEN 2 ELSE 3 END AS level FROM ${rule_set_results})
    GROUP BY rule_set
)
