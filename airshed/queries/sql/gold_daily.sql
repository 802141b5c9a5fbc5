WITH readings AS (SELECT * FROM silver_history)
SELECT * FROM ${summary_of_readings}
