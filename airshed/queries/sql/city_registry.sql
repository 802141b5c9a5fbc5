SELECT * EXCLUDE (owner_id, first_copy_id),
       CASE WHEN name IS NULL OR country IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing_field'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'bad_position'
            WHEN first_copy_id < entry_id THEN 'repeated' WHEN owner_id < entry_id THEN 'slug_taken' ELSE 'ok' END AS status,
       CASE WHEN slug IS NOT NULL THEN owner_id END AS slug_owner_id
FROM (
    SELECT *, replace(lower(name), ' ', '_') AS slug, min(entry_id) OVER (PARTITION BY slug) AS owner_id,
           min(entry_id) OVER (PARTITION BY name, country, latitude, longitude) AS first_copy_id
    FROM cities
)
