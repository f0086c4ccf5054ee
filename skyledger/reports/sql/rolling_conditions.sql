-- uses: observation_series
SELECT o.city, o.valid_at AS observed_at, count(*) AS observed, count(*) FILTER (w.max_rainfall > 0) AS wet_rows,
    round(avg(possible), 9) AS mean_temperature, min(possible) AS min_temperature,
    max(possible) AS max_temperature, max(w.max_rainfall) AS peak_rainfall
FROM observation_series o
JOIN (SELECT *, if(abs(temperature) <= 60, temperature, NULL) AS possible FROM observation_series) w
    ON w.city = o.city AND w.valid_at <= o.valid_at AND w.valid_at > o.valid_at - INTERVAL 24 HOUR
GROUP BY ALL
