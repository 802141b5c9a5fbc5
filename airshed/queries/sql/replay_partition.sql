WITH rebuilt AS (SELECT * FROM ${bronze_to_silver} WHERE ingestion_date IN (DATE '2026-03-27', DATE '2026-03-28'))
SELECT * FROM silver_history ANTI JOIN rebuilt USING (ingestion_date)
UNION ALL
SELECT * FROM rebuilt
