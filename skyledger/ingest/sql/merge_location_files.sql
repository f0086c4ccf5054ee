-- uses: locations_dim
WITH winners AS (
    SELECT locations_dim.*
    FROM locations_dim
    JOIN location_files USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY saved_at DESC, file_id DESC) = 1
)
SELECT w.* EXCLUDE (file_id), w.file_id,
    CASE
        WHEN l.city IS NULL THEN 'inserted'
        WHEN (w.latitude, w.longitude, w.locationkey, w.country, w.rainfall_stations, w.geohash)
            IS DISTINCT FROM (l.latitude, l.longitude, l.locationkey, l.country, l.rainfall_stations, l.geohash)
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM winners w
LEFT JOIN locations l ON w.city = l.city
UNION ALL
SELECT *, NULL, 'unchanged' FROM locations WHERE city NOT IN (SELECT city FROM winners)
