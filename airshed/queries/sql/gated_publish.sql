WITH checked AS ${history_with_faults}, readings AS (SELECT * FROM checked WHERE is_valid)
SELECT *, (SELECT CASE WHEN bool_and(is_valid) THEN 2 ELSE 1 END FROM checked) AS attempt
FROM ${summary_of_readings}
