-- uses: daily_vintages
SELECT city, model, valid_date, forecast_taken, max_temperature,
    lag(forecast_taken) OVER by_vintage AS previous_taken, lag(max_temperature) OVER by_vintage AS previous_max,
    max_temperature - previous_max AS step
FROM daily_vintages
WHERE max_temperature IS NOT NULL
WINDOW by_vintage AS (PARTITION BY city, model, valid_date ORDER BY forecast_taken)
