WITH silver AS ${cycled_readings},
last_passed AS (
    SELECT run.run_id, run.started_at
    FROM poll_runs AS run JOIN silver ON (silver.ingested_at, silver.run_id) <= (run.started_at, run.run_id)
    GROUP BY ALL
    HAVING bool_and(is_valid)
    ORDER BY run.started_at DESC, run.run_id DESC
    LIMIT 1
), readings AS (
    SELECT silver.* FROM silver
    JOIN last_passed AS run ON (silver.ingested_at, silver.run_id) <= (run.started_at, run.run_id)
)
SELECT *, (SELECT run_id FROM last_passed) AS published_run_id FROM ${summary_of_readings}
