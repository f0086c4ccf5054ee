-- uses: observation_series, hourly_vintages
SELECT o.city, o.valid_at AS observed_at, m.model, o.temperature AS observed_temperature, f.forecast_taken,
    f.temperature AS forecast_temperature, f.rain_probability
FROM observation_series o
CROSS JOIN unnest(['AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice']) m(model)
LEFT JOIN hourly_vintages f
    ON f.city = o.city AND f.valid_at = o.valid_at AND f.model = m.model
    AND f.forecast_taken <= o.valid_at - INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY o.id, m.model ORDER BY f.forecast_taken DESC) = 1
