-- uses: route_stations
WITH RECURSIVE reachable(city, other) AS (
    SELECT city, city FROM locations
    UNION
    SELECT r.city, b.city
    FROM reachable r
    JOIN route_stations a ON a.city = r.other
    JOIN route_stations b USING (provider, station_id)
)
SELECT r.city, min(other) AS group_city, count(DISTINCT other) AS group_cities,
    count(DISTINCT provider || ' ' || station_id) AS group_gauges
FROM reachable r
LEFT JOIN route_stations g ON g.city = r.other
GROUP BY r.city
