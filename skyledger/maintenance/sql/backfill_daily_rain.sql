-- uses: yesterday_rain_total
SELECT id, city, model, valid_date, forecast_taken,
    if(valid_date = DATE '2024-10-26', (SELECT total FROM yesterday_rain_total), rain_volume) AS rain_volume
FROM daily_forecast
