-- uses: gauge_archive, route_stations
WITH readings AS (
    SELECT DISTINCT city, station_id, reading_time, rainfall
    FROM gauge_archive
    JOIN route_stations USING (provider, station_id)
),
compared AS (
    SELECT city, own.station_id, own.rainfall, median(peer.rainfall) AS peer_value
    FROM readings own
    JOIN readings peer USING (city, reading_time)
    WHERE own.station_id <> peer.station_id
    GROUP BY city, reading_time, own.station_id, own.rainfall
    HAVING count(*) >= 2
)
SELECT city, station_id, count(*) AS compared, sum(rainfall) AS station_total, sum(peer_value) AS peer_total,
    round(station_total - 3 * peer_total, 6) > 1 OR round(peer_total - 3 * station_total, 6) > 1 AS suspect
FROM compared
GROUP BY city, station_id
