SELECT ingestion_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after, count(DISTINCT {'city': city, 'at': ingested_at}) AS distinct_keys
FROM (SELECT *, false AS added FROM silver_history UNION ALL SELECT *, true FROM ${bronze_to_silver})
GROUP BY ingestion_date
