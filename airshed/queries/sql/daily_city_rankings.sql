SELECT ingestion_date, ranking,
       (row_number() OVER (PARTITION BY ingestion_date, ranking ORDER BY score DESC, city, country))::INT AS place,
       city, country, score
FROM (SELECT *, unnest(['hottest', 'most_polluted']) AS ranking, unnest([max_temp_c, avg_us_aqi]) AS score FROM ${plausible_days})
WHERE score IS NOT NULL
QUALIFY place <= 10
