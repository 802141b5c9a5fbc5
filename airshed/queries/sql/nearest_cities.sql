WITH placed AS (SELECT * FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT entry_id, (row_number() OVER (PARTITION BY entry_id ORDER BY distance_m, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance_m
FROM (
    SELECT a.entry_id, b.entry_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
           ))))::BIGINT AS distance_m
    FROM placed AS a JOIN placed AS b ON a.entry_id <> b.entry_id AND b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
)
WHERE distance_m <= 100000
QUALIFY neighbour_rank <= 5
