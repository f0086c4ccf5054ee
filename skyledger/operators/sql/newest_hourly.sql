-- uses: hourly_vintages
SELECT *
FROM hourly_vintages
QUALIFY forecast_taken = max(forecast_taken) OVER (PARTITION BY city, model, valid_at)
