SELECT city, id, valid_date + CAST(valid_time AS TIME) AS observed_at, temperature, wind_speed, wind_direction,
    avg_rainfall, count(*) OVER (PARTITION BY city) AS rows_seen
FROM observations
WHERE city IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, id DESC) = 1
