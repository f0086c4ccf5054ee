WITH files AS (
    SELECT file_id, CAST(if(json_valid(file_json), file_json, NULL) AS JSON) AS document FROM location_files
),
entries AS (
    SELECT file_id, unnest(json_keys(document)) AS city, unnest(document -> '$.*') AS entry,
        generate_subscripts(json_keys(document), 1) AS place
    FROM files
    WHERE json_type(document) = 'OBJECT'
)
SELECT file_id, city, entry ->> 'latitude' AS latitude, entry ->> 'longitude' AS longitude,
    entry ->> 'locationkey' AS locationkey, entry ->> 'country' AS country,
    CAST(entry -> 'rainfall_stations' AS VARCHAR[]) AS rainfall_stations, entry ->> 'geohash' AS geohash
FROM entries
QUALIFY place = max(place) OVER (PARTITION BY file_id, city)
