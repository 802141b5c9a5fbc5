SELECT * EXCLUDE (missing, out_of_range, is_valid), array_to_string(missing || out_of_range, ',') AS reasons
FROM ${history_with_faults}
WHERE NOT is_valid
