-- uses: weather_rows
SELECT table_name, city, model, valid_date, count(*) AS row_count, max(temperature) AS top_temperature,
    sum(rain) AS rain_sum
FROM weather_rows
GROUP BY ALL
