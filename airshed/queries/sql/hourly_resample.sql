WITH series AS ${temperature_series}
SELECT city, country, ingested_at AS grid_at, temperature_c, false AS interpolated
FROM series WHERE ingested_at = date_trunc('hour', ingested_at)
UNION ALL
SELECT city, country, grid_at,
       temperature_c + (next_c - temperature_c) * (epoch_us(grid_at) - epoch_us(ingested_at))
                       / (epoch_us(next_at) - epoch_us(ingested_at)),
       true
FROM (SELECT *, date_trunc('hour', ingested_at) + to_hours(unnest([1, 2, 3])) AS grid_at FROM series)
WHERE grid_at < next_at AND next_at <= ingested_at + INTERVAL 180 MINUTE
