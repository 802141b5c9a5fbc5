-- The history's rows that have a city, a country and a date.
SELECT * FROM silver_history WHERE city IS NOT NULL AND country IS NOT NULL AND ingestion_date IS NOT NULL
