-- uses: temperature_pairs
WITH differences AS (
    SELECT city, forecast_taken, valid_at, avg(abs(a.temperature - b.temperature)) AS difference
    FROM temperature_pairs a
    JOIN temperature_pairs b USING (city, forecast_taken, valid_at)
    GROUP BY ALL
),
ensembles AS (
    SELECT city, forecast_taken, valid_at, lead_hours, avg(abs(error)) AS miss, avg(error) AS mean_error,
        stddev_samp(temperature) AS deviation, bool_and(error > 0) OR bool_and(error < 0) AS is_outside
    FROM temperature_pairs
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT lead_hours, count(*) AS cases, avg(miss - difference / 2) AS crps, avg(deviation) AS spread,
    sqrt(avg(mean_error ^ 2)) AS rmse, count(*) FILTER (is_outside) AS outside
FROM ensembles
JOIN differences USING (city, forecast_taken, valid_at)
GROUP BY lead_hours
