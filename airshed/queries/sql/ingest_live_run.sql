SELECT run_id, entry_id, city, outcome, strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at,
       ingestion_date AS run_date, temperature_c AS temperature_2m, us_aqi
FROM ${polled_readings}
