-- The last delivered reading of each gauge and time, if it is usable.
SELECT provider, station_id, reading_time, rainfall
FROM gauge_readings
WHERE provider IS NOT NULL AND station_id IS NOT NULL AND reading_time IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY provider, station_id, reading_time) AND rainfall >= 0
