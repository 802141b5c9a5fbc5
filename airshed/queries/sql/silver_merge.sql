SELECT * FROM ${bronze_to_silver} AS refined
ANTI JOIN silver_history AS stored
    ON refined.city IS NOT DISTINCT FROM stored.city AND refined.ingested_at IS NOT DISTINCT FROM stored.ingested_at
