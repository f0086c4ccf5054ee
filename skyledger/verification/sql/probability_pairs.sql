-- uses: forecast_pairs
SELECT *, CAST(max_rainfall > 0 AS INTEGER) AS wet
FROM forecast_pairs
WHERE rain_probability BETWEEN 0 AND 100 AND max_rainfall IS NOT NULL
