WITH readings AS (SELECT * FROM ${dated_readings} WHERE temperature_c BETWEEN -90 AND 60),
days AS ${placed_days}
SELECT own.city, own.country, own.ingestion_date, own.mean_temp_c, count(other.id) AS neighbour_count,
       CASE WHEN neighbour_count >= 3 THEN median(other.mean_temp_c) END AS neighbour_median_c,
       round(abs(own.mean_temp_c - neighbour_median_c), 6) > 5 AS suspect
FROM days AS own
LEFT JOIN ${nearby_days} AS link ON link.id = own.id AND same_date
LEFT JOIN days AS other ON other.id = other_id
GROUP BY own.city, own.country, own.ingestion_date, own.mean_temp_c
