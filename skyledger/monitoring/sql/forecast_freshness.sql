SELECT city, table_name, model, max(forecast_taken) AS newest_taken,
    CAST(floor((epoch(TIMESTAMP '2024-10-27 01:01:00') - epoch(newest_taken)) / 3600) AS BIGINT) AS age_hours,
    coalesce(newest_taken < TIMESTAMP '2024-10-26 01:01:00', true) AS stale
FROM locations
CROSS JOIN unnest(['hourly_forecast', 'daily_forecast']) t(table_name)
CROSS JOIN unnest(['AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice']) m(model)
LEFT JOIN (
    SELECT 'hourly_forecast' AS table_name, city, model, forecast_taken FROM hourly_forecast
    WHERE forecast_taken <= TIMESTAMP '2024-10-27 01:01:00'
    UNION ALL
    SELECT 'daily_forecast', city, model, forecast_taken FROM daily_forecast
    WHERE forecast_taken <= TIMESTAMP '2024-10-27 01:01:00'
) USING (city, table_name, model)
GROUP BY city, table_name, model
