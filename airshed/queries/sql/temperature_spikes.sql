SELECT city, country, ingested_at, temperature_c, previous_c, next_c
FROM ${temperature_series}
WHERE previous_at >= ingested_at - INTERVAL 180 MINUTE AND next_at <= ingested_at + INTERVAL 180 MINUTE
  AND (round(temperature_c - greatest(previous_c, next_c), 6) >= 10
       OR round(least(previous_c, next_c) - temperature_c, 6) >= 10)
