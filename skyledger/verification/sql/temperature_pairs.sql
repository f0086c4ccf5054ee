-- uses: forecast_pairs
SELECT *, temperature - observed_temperature AS error
FROM forecast_pairs
WHERE abs(temperature) <= 60 AND abs(observed_temperature) <= 60
