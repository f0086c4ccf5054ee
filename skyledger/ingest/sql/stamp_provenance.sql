-- uses: successful_responses
SELECT run_ts, city, feed, provider AS model, date_trunc('hour', run_ts) AS forecast_taken
FROM successful_responses
WHERE feed IN ('hourly', 'daily')
    AND provider IN ('AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice')
