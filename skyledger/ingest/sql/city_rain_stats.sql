-- uses: station_rain_stats, route_stations
SELECT run_ts, city, max(max_rainfall) AS max_rainfall, min(min_rainfall) AS min_rainfall,
    avg(avg_rainfall) AS avg_rainfall
FROM station_rain_stats
JOIN route_stations USING (city, provider, station_id)
GROUP BY ALL
