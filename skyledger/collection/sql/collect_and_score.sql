-- uses: observation_rows, hourly_rows, daily_rows
-- Each table after loading and retention, with only the last row of each key.
WITH observed AS (
    FROM (FROM observations UNION ALL BY NAME FROM observation_rows)
    WHERE valid_date + INTERVAL 21 DAY >= TIMESTAMP '2024-10-27 01:01:00' AND valid_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, valid_date, valid_time ORDER BY run_ts DESC NULLS LAST, id DESC) = 1
        AND abs(temperature) <= 60
),
hourly AS (
    FROM (FROM hourly_forecast UNION ALL BY NAME FROM hourly_rows)
    WHERE forecast_taken + INTERVAL 7 DAY >= TIMESTAMP '2024-10-27 01:01:00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, model, forecast_taken, valid_date, valid_time
        ORDER BY run_ts DESC NULLS LAST, record_no DESC, id DESC
    )
),
daily AS (
    FROM (FROM daily_forecast UNION ALL BY NAME FROM daily_rows)
    WHERE forecast_taken + INTERVAL 21 DAY >= TIMESTAMP '2024-10-27 01:01:00'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, model, forecast_taken, valid_date ORDER BY run_ts DESC NULLS LAST, record_no DESC, id DESC
    )
),
observed_days AS (
    SELECT city, valid_date, min(temperature) AS lowest, max(temperature) AS highest
    FROM observed
    GROUP BY ALL
    HAVING count(*) >= 20
),
compared AS (
    SELECT 'hourly' AS measure, model,
        floor((epoch(valid_date + CAST(valid_time AS TIME)) - epoch(forecast_taken)) / 3600) AS ahead,
        hourly.temperature AS forecast, observed.temperature AS actual
    FROM hourly JOIN observed USING (city, valid_date, valid_time)
    UNION ALL
    SELECT unnest(['min', 'max']), model, valid_date - CAST(forecast_taken AS DATE),
        unnest([min_temperature, max_temperature]), unnest([lowest, highest])
    FROM daily JOIN observed_days USING (city, valid_date)
)
SELECT measure, model, CAST(ahead AS INTEGER) AS lead_time, count(*) AS pairs,
    round(avg(forecast - actual), 9) AS bias, avg(abs(forecast - actual)) AS mae
FROM compared
WHERE model IS NOT NULL AND ahead >= 0 AND abs(forecast) <= 60
GROUP BY ALL
