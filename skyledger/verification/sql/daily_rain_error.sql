-- uses: daily_vintages, gauge_series, route_stations
WITH totals AS (
    SELECT provider, station_id, CAST(reading_time - INTERVAL 1 MINUTE AS DATE) AS valid_date, sum(rainfall) AS total
    FROM gauge_series
    WHERE epoch_us(reading_time) % if(provider = 'SEPA', 3600000000, 900000000) = 0
    GROUP BY ALL
    HAVING count(*) = if(provider = 'SEPA', 24, 96)
),
observed_days AS (
    SELECT city, valid_date, avg(total) AS observed
    FROM (SELECT DISTINCT city, provider, station_id FROM route_stations) JOIN totals USING (provider, station_id)
    GROUP BY ALL
)
SELECT model, CAST(valid_date - CAST(forecast_taken AS DATE) AS INTEGER) AS lead_days, count(*) AS pairs,
    round(avg(rain_volume - observed), 9) AS bias, avg(abs(rain_volume - observed)) AS mae,
    sqrt(avg((rain_volume - observed) ^ 2)) AS rmse
FROM daily_vintages JOIN observed_days USING (city, valid_date)
WHERE rain_volume >= 0 AND lead_days >= 0
GROUP BY ALL
