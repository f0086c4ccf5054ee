-- uses: hourly_vintages, daily_vintages
SELECT city, model, forecast_taken, valid_date, d.min_temperature AS daily_min, min(h.temperature) AS hourly_min,
    d.max_temperature AS daily_max, max(h.temperature) AS hourly_max, d.rain_volume AS daily_rain,
    sum(h.rain_volume) AS hourly_rain
FROM daily_vintages d
JOIN hourly_vintages h USING (city, model, forecast_taken, valid_date)
GROUP BY ALL
HAVING count(*) >= 24
