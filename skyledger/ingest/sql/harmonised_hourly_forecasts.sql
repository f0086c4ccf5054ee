-- uses: accepted_records
SELECT run_ts, city, provider AS model, record_no, utc_time AS valid_utc,
    CAST(floor((epoch(utc_time) - epoch(date_trunc('hour', run_ts))) / 3600) AS INTEGER) AS lead_hours,
    measures[1] AS temperature, measures[2] / if(wind_unit = 'km/h', 3.6, 1) AS wind_speed_ms
FROM accepted_records
LEFT JOIN endpoints USING (feed, provider)
WHERE feed = 'hourly' AND utc_time IS NOT NULL
