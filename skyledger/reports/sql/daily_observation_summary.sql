-- uses: observed_winds
SELECT city, valid_date, count(*) AS observed, min(possible) AS min_temperature, max(possible) AS max_temperature,
    round(avg(possible), 9) AS mean_temperature, max(wind_speed) FILTER (wind_speed >= 0) AS peak_wind,
    count(*) FILTER (max_rainfall > 0) AS wet_rows, first(point ORDER BY votes DESC, point) AS prevailing_wind
FROM (
    SELECT *, if(abs(temperature) <= 60, temperature, NULL) AS possible,
        count(point) OVER (PARTITION BY city, valid_date, point) AS votes
    FROM observed_winds
)
GROUP BY ALL
