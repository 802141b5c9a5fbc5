SELECT run_id, started_at, count(entry_id) AS requested, count(*) FILTER (outcome = 'landed') AS written,
       count(*) FILTER (outcome = 'bad_entry') AS bad_entry,
       count(*) FILTER (outcome = 'weather_failed') AS weather_failed,
       count(*) FILTER (outcome = 'air_quality_failed') AS air_quality_failed,
       count(*) FILTER (outcome <> 'landed' AND outcome_before = 'landed') AS newly_skipped
FROM poll_runs
LEFT JOIN (
    SELECT *, lag(outcome) OVER (PARTITION BY entry_id ORDER BY ingested_at, run_id) AS outcome_before
    FROM ${polled_readings}
) USING (run_id)
GROUP BY run_id, started_at
