-- uses: accepted_records
SELECT run_ts, city, provider AS model, record_no, date_trunc('hour', run_ts) AS forecast_taken,
    CAST(written_time AS DATE) AS valid_date, strftime(written_time, '%H:%M:%S') AS valid_time,
    measures[1] AS temperature, measures[2] AS wind_speed, measures[3] AS wind_direction,
    measures[4] AS rain_probability, measures[5] AS rain_volume
FROM accepted_records
WHERE feed = 'hourly'
