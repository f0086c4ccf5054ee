-- uses: temperature_pairs
SELECT city, model, count(*) AS cases, avg(abs(error)) AS mae,
    CAST(rank() OVER (PARTITION BY city ORDER BY round(sum(abs(error)), 6)) AS INTEGER) AS model_rank
FROM (
    SELECT *
    FROM temperature_pairs
    WHERE model IN ('AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice')
    QUALIFY count(*) OVER (PARTITION BY city, forecast_taken, valid_at) = 4
)
GROUP BY city, model
