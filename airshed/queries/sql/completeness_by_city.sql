SELECT city, country, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       missing_count / row_count AS missing_share, max(stamp) FILTER (NOT missing) AS last_present_at
FROM (
    SELECT city, country, ingested_at AS stamp,
           unnest(['ingested_at', 'temperature_c', 'humidity_pct', 'wind_speed_kmh', 'precipitation_mm', 'pm2_5', 'pm10',
                   'us_aqi']) AS column_name,
           coalesce(isnan(unnest([epoch(ingested_at), temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm,
                                  pm2_5, pm10, us_aqi])), true) AS missing
    FROM silver_history
)
GROUP BY city, country, column_name
