-- uses: temperature_pairs
SELECT model, valid_date,
    CAST(row_number() OVER (PARTITION BY model, valid_date ORDER BY round(abs(error), 6) DESC, id) AS INTEGER)
        AS miss_rank,
    id AS forecast_id, city, valid_time, forecast_taken, temperature AS forecast_temperature, observed_temperature,
    round(abs(error), 6) AS miss
FROM temperature_pairs
QUALIFY miss_rank <= 20
