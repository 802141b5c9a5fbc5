SELECT later.*, CASE WHEN earlier.reading_count IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       coalesce(earlier.reading_count, 0) AS previous_reading_count
FROM ${medallion_run} AS later
LEFT JOIN ${gold_daily} AS earlier
    ON later.city IS NOT DISTINCT FROM earlier.city AND later.country IS NOT DISTINCT FROM earlier.country
    AND later.ingestion_date IS NOT DISTINCT FROM earlier.ingestion_date
WHERE later.reading_count > coalesce(earlier.reading_count, 0)
