WITH cities AS (
    SELECT *, [station FOR station IN rainfall_stations IF station IS NOT NULL] AS gauges FROM locations
)
SELECT city, 'bad_latitude' AS problem, latitude AS setting
FROM cities
WHERE (regexp_full_match(latitude, '[-+]?[0-9.]+') AND abs(TRY_CAST(latitude AS DOUBLE)) <= 90) IS NOT TRUE
UNION ALL
SELECT city, 'bad_longitude', longitude
FROM cities
WHERE (regexp_full_match(longitude, '[-+]?[0-9.]+') AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180) IS NOT TRUE
UNION ALL
SELECT city, 'no_locationkey', locationkey FROM cities WHERE coalesce(trim(locationkey), '') = ''
UNION ALL
SELECT city, 'no_geohash', geohash FROM cities WHERE coalesce(trim(geohash), '') = ''
UNION ALL
SELECT city, 'no_gauge_network', country
FROM cities
WHERE coalesce(country, '') NOT IN ('England', 'Wales', 'Scotland')
UNION ALL
SELECT city, 'no_gauges', NULL FROM cities WHERE coalesce(len(gauges), 0) = 0
UNION ALL
SELECT city, 'repeated_gauge', array_to_string(gauges, ',') FROM cities WHERE list_unique(gauges) < len(gauges)
