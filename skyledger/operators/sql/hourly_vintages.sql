-- The last stored hourly forecast of each city, model, vintage and moment.
SELECT *, valid_date + CAST(valid_time AS TIME) AS valid_at
FROM hourly_forecast
WHERE city IS NOT NULL AND model IS NOT NULL AND forecast_taken IS NOT NULL AND valid_at IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, model, forecast_taken, valid_date, valid_time)
