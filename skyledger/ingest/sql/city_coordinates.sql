-- The cities whose coordinates are plain decimal numbers on the globe.
SELECT city, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
FROM locations
WHERE regexp_full_match(latitude || ' ' || longitude, '[-+]?[0-9.]+ [-+]?[0-9.]+')
    AND abs(lat) <= 90 AND abs(lon) <= 180
