-- uses: forecast_pairs
SELECT city, model,
    count(*) FILTER (rain_volume > 0 AND max_rainfall > 0) AS hits,
    count(*) FILTER (rain_volume <= 0 AND max_rainfall > 0) AS misses,
    count(*) FILTER (rain_volume > 0 AND max_rainfall <= 0) AS false_alarms,
    count(*) FILTER (rain_volume <= 0 AND max_rainfall <= 0) AS correct_dry,
    hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM forecast_pairs
WHERE rain_volume IS NOT NULL AND max_rainfall IS NOT NULL
GROUP BY city, model
