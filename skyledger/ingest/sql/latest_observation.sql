-- uses: accepted_records
SELECT run_ts, city, CAST(written_time AS DATE) AS valid_date, strftime(written_time, '%H:%M:%S') AS valid_time,
    measures[1] AS temperature, measures[2] AS wind_speed, label AS wind_direction
FROM accepted_records
WHERE feed = 'observation' AND record_no = size - 1
