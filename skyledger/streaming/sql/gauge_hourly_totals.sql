-- uses: gauge_archive
SELECT provider, station_id, date_trunc('hour', reading_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hour_end,
    count(*) AS readings, sum(rainfall) AS rainfall
FROM gauge_archive
GROUP BY ALL
