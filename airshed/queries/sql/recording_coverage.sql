SELECT slug, count(entry_id) AS entry_count, min(entry_id) AS first_entry_id, file_name,
       CASE WHEN file_name IS NULL THEN 'unrecorded' WHEN entry_count = 0 THEN 'orphan' ELSE 'recorded' END AS status
FROM (SELECT entry_id, replace(lower(name), ' ', '_') AS slug FROM cities WHERE name IS NOT NULL)
FULL JOIN (SELECT file_name, left(file_name, -5) AS slug FROM recordings WHERE ends_with(file_name, '.json')) USING (slug)
GROUP BY slug, file_name
