-- uses: hourly_vintages, observation_series
SELECT f.*, o.id AS observed_id, o.temperature AS observed_temperature, o.max_rainfall,
    CAST(floor((epoch(f.valid_at) - epoch(forecast_taken)) / 3600) AS INTEGER) AS lead_hours
FROM hourly_vintages f
JOIN observation_series o ON o.city = f.city AND o.valid_at = f.valid_at
WHERE lead_hours >= 0
