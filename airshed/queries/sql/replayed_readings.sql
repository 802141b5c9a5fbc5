-- Every entry's outcome in a replay, with the recorded fields of those that landed.
WITH files AS ${parsed_recordings},
attempts AS (
    SELECT entry_id, replace(lower(name), ' ', '_') AS slug, file_name,
           CASE WHEN name IS NULL OR cities.country IS NULL OR cities.latitude IS NULL OR cities.longitude IS NULL
                THEN 'bad_entry'
                WHEN file_name IS NULL THEN 'no_recording' WHEN NOT readable THEN 'unreadable' ELSE 'landed' END AS outcome
    FROM cities LEFT JOIN files ON file_name = replace(lower(name), ' ', '_') || '.json'
)
SELECT entry_id, slug, outcome, files.* EXCLUDE (ingested_at),
       CASE WHEN outcome = 'landed' THEN '2026-04-07T06:00:00.000000+00:00' END AS ingested_at
FROM attempts LEFT JOIN files ON attempts.file_name = files.file_name AND outcome = 'landed'
