WITH unchecked AS (SELECT 0 AS run_id, * FROM ${replayed_readings} WHERE outcome = 'landed')
SELECT * EXCLUDE (run_id) FROM ${ranked_snapshots}
