SELECT * EXCLUDE (line_id, run_date, readable) FROM ${kept_lines}
