-- uses: route_stations
SELECT city, entry_no, feed, provider, station_id, base_url || path AS url, credential_header
FROM (
    SELECT city, entry_no, 'rainfall' AS feed, provider, station_id,
        CASE provider
            WHEN 'DEFRA' THEN station_id || '/readings'
            WHEN 'NRW' THEN '?location=' || station_id || '&parameter=10100'
            ELSE station_id || '?all=true'
        END AS path
    FROM route_stations
    UNION ALL
    SELECT city, 0, 'observation', 'MetOffice', NULL, geohash FROM locations
)
LEFT JOIN endpoints USING (feed, provider)
