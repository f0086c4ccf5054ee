-- uses: temperature_pairs
WITH totals AS (
    SELECT model, count(*) AS pairs, avg(abs(error)) AS mae FROM temperature_pairs GROUP BY model
),
excesses AS (
    SELECT model, pairs, mae, sum(abs(error) - mae) AS excess
    FROM temperature_pairs
    JOIN totals USING (model)
    GROUP BY model, pairs, mae, city, valid_date
)
SELECT model, pairs, count(*) AS blocks, mae, mae - 1.96 * sqrt(sum(excess ^ 2)) / pairs AS mae_low,
    mae + 1.96 * sqrt(sum(excess ^ 2)) / pairs AS mae_high
FROM excesses
GROUP BY model, pairs, mae
