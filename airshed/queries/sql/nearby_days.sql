-- The pairs of different rows of `days` that are at most 50 km and one day apart.
SELECT a.id, b.id AS other_id, a.ingestion_date = b.ingestion_date AS same_date
FROM days AS a JOIN days AS b ON b.north BETWEEN a.north - 0.5 AND a.north + 0.5
WHERE a.id <> b.id AND abs(a.ingestion_date - b.ingestion_date) <= 1
  AND 2 * 6371 * asin(least(1, sqrt(
          sin(radians(b.north - a.north) / 2) ** 2
          + cos(radians(a.north)) * cos(radians(b.north)) * sin(radians(b.east - a.east) / 2) ** 2
      ))) <= 50
