-- uses: temperature_pairs
SELECT model, lead_hours, count(*) AS pairs, round(avg(error), 9) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error ^ 2)) AS rmse
FROM temperature_pairs
GROUP BY ALL
