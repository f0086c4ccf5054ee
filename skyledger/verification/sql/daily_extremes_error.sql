-- uses: daily_vintages, observation_series
WITH observed_days AS (
    SELECT city, valid_date, min(temperature) AS lowest, max(temperature) AS highest
    FROM observation_series
    WHERE abs(temperature) <= 60
    GROUP BY ALL
    HAVING count(*) >= 20
),
extremes AS (
    SELECT model, CAST(valid_date - CAST(forecast_taken AS DATE) AS INTEGER) AS lead_days,
        unnest(['min', 'max']) AS measure, unnest([min_temperature, max_temperature]) AS forecast,
        unnest([lowest, highest]) AS observed
    FROM daily_vintages
    JOIN observed_days USING (city, valid_date)
)
SELECT model, lead_days, measure, count(*) AS pairs, round(avg(forecast - observed), 9) AS bias,
    avg(abs(forecast - observed)) AS mae
FROM extremes
WHERE lead_days >= 0 AND abs(forecast) <= 60
GROUP BY ALL
