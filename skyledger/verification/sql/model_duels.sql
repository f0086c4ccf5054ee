-- uses: temperature_pairs
SELECT city, a.model, b.model AS rival, count(*) AS duels,
    sum(sign(round(abs(b.error), 6) - round(abs(a.error), 6)) + 1) / 2 AS wins
FROM temperature_pairs a
JOIN temperature_pairs b USING (city, forecast_taken, valid_at)
WHERE a.model <> b.model
GROUP BY ALL
