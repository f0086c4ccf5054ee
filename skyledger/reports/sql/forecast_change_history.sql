-- uses: daily_vintages
WITH changes AS (
    SELECT *, [min_temperature, max_temperature, rain_probability, rain_volume] AS stated
    FROM daily_vintages
    QUALIFY stated IS DISTINCT FROM lag(stated) OVER (PARTITION BY city, model, valid_date ORDER BY forecast_taken)
),
versions AS (
    SELECT *, lead(forecast_taken) OVER (PARTITION BY city, model, valid_date ORDER BY forecast_taken) AS stood_until
    FROM changes
)
SELECT city, model, valid_date, v.forecast_taken AS stood_from, stood_until, count(*) AS vintages,
    v.min_temperature, v.max_temperature, v.rain_probability, v.rain_volume
FROM versions v
JOIN daily_vintages d USING (city, model, valid_date)
WHERE d.forecast_taken >= v.forecast_taken AND (d.forecast_taken < stood_until OR stood_until IS NULL)
GROUP BY ALL
