-- uses: weather_rows
WITH kept AS (
    SELECT * FROM weather_rows WHERE expires IS NULL OR expires >= TIMESTAMP '2024-10-27 01:01:00'
),
yesterday AS (
    SELECT fsum(rain) AS total
    FROM kept
    WHERE table_name = 'hourly_forecast' AND model = 'MetOffice' AND valid_date = DATE '2024-10-26'
)
SELECT table_name, city, model, valid_date, count(*) AS row_count, max(temperature) AS top_temperature,
    sum(if(table_name = 'daily_forecast' AND valid_date = DATE '2024-10-26', (FROM yesterday), rain)) AS rain_sum
FROM kept
GROUP BY ALL
