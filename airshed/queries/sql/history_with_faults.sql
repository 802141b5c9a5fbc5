WITH unchecked AS (SELECT * FROM silver_history)
SELECT * FROM ${readings_with_faults}
