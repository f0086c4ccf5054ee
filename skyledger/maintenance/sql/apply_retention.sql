SELECT table_name, id, city, aged_from
FROM (
    SELECT 'observations' AS table_name, id, city, CAST(valid_date AS TIMESTAMP) AS aged_from, 21 AS days
    FROM observations
    UNION ALL
    SELECT 'hourly_forecast', id, city, forecast_taken, 7 FROM hourly_forecast
    UNION ALL
    SELECT 'daily_forecast', id, city, forecast_taken, 21 FROM daily_forecast
)
WHERE aged_from IS NULL OR aged_from >= TIMESTAMP '2024-10-27 01:01:00' - to_days(days)
