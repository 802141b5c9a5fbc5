WITH readings AS (SELECT * FROM silver_history UNION ALL SELECT * FROM ${silver_merge})
SELECT * FROM ${summary_of_readings}
