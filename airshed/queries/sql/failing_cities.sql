WITH attempts AS (
    SELECT entry_id, city AS name, run_id, outcome, error,
           row_number() OVER in_order AS number,
           count(*) FILTER (outcome = 'landed') OVER in_order AS landings
    FROM (SELECT *, replace(outcome, '_failed', '') AS endpoint FROM ${polled_readings})
    LEFT JOIN ${fetch_payloads} USING (run_id, entry_id, endpoint)
    WINDOW in_order AS (PARTITION BY entry_id ORDER BY ingested_at, run_id)
), streaks AS (
    SELECT *, (count(*) FILTER (outcome <> 'landed') OVER (PARTITION BY entry_id, landings))::INT AS streak
    FROM attempts
)
SELECT entry_id, name, count(*) AS run_count, count(*) FILTER (outcome <> 'landed') AS skipped_runs,
       max(streak) AS longest_streak, last(streak ORDER BY number) AS current_streak,
       last(outcome ORDER BY number) FILTER (outcome <> 'landed') AS last_outcome,
       last(error ORDER BY number) FILTER (outcome <> 'landed') AS last_error,
       last(run_id ORDER BY number) FILTER (outcome = 'landed') AS last_landed_run_id
FROM streaks
GROUP BY entry_id, name
HAVING skipped_runs > 0
