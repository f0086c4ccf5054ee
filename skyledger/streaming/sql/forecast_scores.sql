-- uses: temperature_pairs
SELECT city, model, valid_date, count(*) AS pairs, avg(abs(error)) AS mae, max(abs(error)) AS worst_miss
FROM temperature_pairs
GROUP BY ALL
