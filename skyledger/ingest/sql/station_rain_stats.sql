-- uses: last_readings
SELECT run_ts, city, provider, station_id, CAST(len(r.readings) AS INTEGER) AS readings,
    list_max(r.readings) AS max_rainfall, list_min(r.readings) AS min_rainfall,
    list_avg(r.readings) AS avg_rainfall
FROM last_readings r
