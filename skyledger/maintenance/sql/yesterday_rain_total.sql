SELECT DATE '2024-10-26' AS valid_date, fsum(rain_volume) AS total
FROM hourly_forecast
WHERE model = 'MetOffice' AND hourly_forecast.valid_date = DATE '2024-10-26'
