-- uses: body_records
SELECT provider, station_id, utc_time AS reading_time,
    first(measures[1] ORDER BY run_ts DESC, measures[1] DESC) AS rainfall, min(run_ts) AS first_run,
    max(run_ts) AS last_run, count(DISTINCT measures[1]) > 1 AS corrected
FROM body_records
WHERE feed = 'rainfall' AND station_id IS NOT NULL AND utc_time IS NOT NULL AND measures[1] >= 0
GROUP BY ALL
