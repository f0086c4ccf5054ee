-- uses: accepted_records
SELECT run_ts, city, provider AS model, record_no, date_trunc('hour', run_ts) AS forecast_taken,
    CAST(written_time AS DATE) AS valid_date, measures[1] AS min_temperature, measures[2] AS max_temperature,
    measures[3] AS wind_speed, measures[4] AS wind_direction,
    if(provider = 'MetOffice', greatest(measures[5], measures[6]), measures[5]) AS rain_probability,
    if(provider = 'MetOffice', NULL, measures[6]) AS rain_volume
FROM accepted_records
WHERE feed = 'daily'
