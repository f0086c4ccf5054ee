-- uses: maximum_steps
SELECT city, model, valid_date, count(*) AS vintages, arg_min(max_temperature, forecast_taken) AS first_max,
    arg_max(max_temperature, forecast_taken) AS last_max, avg(abs(step)) AS mean_step,
    max(abs(step)) AS largest_step, count(*) FILTER (step * previous_move < 0) AS reversals
FROM (
    SELECT *, lag(step) OVER (PARTITION BY city, model, valid_date, step <> 0 ORDER BY forecast_taken) AS previous_move
    FROM maximum_steps
)
GROUP BY ALL
HAVING count(*) >= 2
