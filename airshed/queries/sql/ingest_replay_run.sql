SELECT entry_id, slug, outcome, city, country, latitude, longitude, ingested_at, temperature_c AS temperature_2m
FROM ${replayed_readings}
