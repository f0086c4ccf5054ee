WITH newest AS (
    SELECT *
    FROM hourly_forecast
    WHERE model = 'MetOffice' AND valid_time IS NOT NULL AND forecast_taken IS NOT NULL AND rain_volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city, valid_date, valid_time ORDER BY forecast_taken DESC, id DESC) = 1
),
sums AS (
    SELECT city, model, valid_date, sum(rain_volume) AS total, count(*) AS hours
    FROM newest
    WHERE valid_date < DATE '2024-10-27'
    GROUP BY ALL
)
SELECT id, city, model, valid_date, coalesce(d.rain_volume, total) AS rain_volume,
    if(d.rain_volume IS NULL, hours, NULL) AS hours_used
FROM daily_forecast d
LEFT JOIN sums USING (city, model, valid_date)
