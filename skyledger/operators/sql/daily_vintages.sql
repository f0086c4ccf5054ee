-- The last stored daily forecast of each city, model, vintage and day.
SELECT *
FROM daily_forecast
WHERE city IS NOT NULL AND model IS NOT NULL AND forecast_taken IS NOT NULL AND valid_date IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, model, forecast_taken, valid_date)
