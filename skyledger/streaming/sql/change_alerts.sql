-- uses: maximum_steps
SELECT * EXCLUDE (step)
FROM maximum_steps
WHERE valid_date - CAST(forecast_taken AS DATE) BETWEEN 0 AND 3 AND round(abs(step), 6) >= 3
