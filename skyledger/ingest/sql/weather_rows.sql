-- uses: observation_rows, hourly_rows, daily_rows
-- The stored rows (null run_ts) and the landed rows of all three tables, each with its time of expiry.
SELECT 'observations' AS table_name, run_ts, city, CAST(NULL AS VARCHAR) AS model, valid_date, temperature,
    avg_rainfall AS rain, valid_date + INTERVAL 21 DAY AS expires
FROM (FROM observations UNION ALL BY NAME FROM observation_rows)
UNION ALL
SELECT 'hourly_forecast', run_ts, city, model, valid_date, temperature, rain_volume,
    forecast_taken + INTERVAL 7 DAY
FROM (FROM hourly_forecast UNION ALL BY NAME FROM hourly_rows)
UNION ALL
SELECT 'daily_forecast', run_ts, city, model, valid_date, max_temperature, rain_volume,
    forecast_taken + INTERVAL 21 DAY
FROM (FROM daily_forecast UNION ALL BY NAME FROM daily_rows)
