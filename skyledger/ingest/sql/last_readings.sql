-- uses: body_records
SELECT run_ts, city, provider, station_id, list(measures[1] ORDER BY record_no) AS readings
FROM body_records
WHERE feed = 'rainfall' AND record_no >= size - 4
GROUP BY ALL
HAVING count(measures[1]) = count(*)
