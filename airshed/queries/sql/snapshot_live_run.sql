WITH unchecked AS (SELECT * FROM ${polled_readings} WHERE outcome = 'landed')
SELECT * FROM ${ranked_snapshots}
