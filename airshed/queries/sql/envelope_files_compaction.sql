SELECT file_name, readable, envelope, city, country, ingested_at, temperature_c AS temperature_2m, us_aqi
FROM ${parsed_recordings}
