-- uses: hourly_rows
SELECT city, model, valid_date, valid_time, forecast_taken, temperature, wind_speed, wind_direction,
    rain_probability, rain_volume,
    CASE WHEN id IS NOT NULL THEN 'kept' WHEN count(id) OVER target > 0 THEN 'updated' ELSE 'inserted' END AS outcome
FROM (FROM hourly_forecast UNION ALL BY NAME FROM hourly_rows)
WHERE COLUMNS(['city', 'model', 'forecast_taken', 'valid_date', 'valid_time']) IS NOT NULL
WINDOW target AS (PARTITION BY city, model, valid_date, valid_time)
QUALIFY row_number() OVER (target ORDER BY forecast_taken DESC, run_ts DESC NULLS LAST, record_no DESC, id DESC) = 1
