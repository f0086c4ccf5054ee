-- uses: temperature_pairs
SELECT model, lead_hours, count(*) AS pairs, avg(abs(error)) AS model_mae,
    avg(abs(b.temperature - observed_temperature)) AS baseline_mae, 1 - model_mae / nullif(baseline_mae, 0) AS skill
FROM temperature_pairs p
ASOF JOIN (FROM observation_series WHERE abs(temperature) <= 60) b
    ON p.city = b.city AND p.forecast_taken >= b.valid_at
WHERE b.valid_at >= p.forecast_taken - INTERVAL 6 HOUR
GROUP BY model, lead_hours
