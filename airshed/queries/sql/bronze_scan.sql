SELECT * EXCLUDE (line_id, run_date, envelope, doc, readable)
FROM ${parsed_lines}
WHERE regexp_matches(envelope, '\S')
