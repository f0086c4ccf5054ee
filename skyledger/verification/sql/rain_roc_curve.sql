-- uses: probability_levels
WITH areas AS (
    SELECT model, sum(a.wet_pairs * b.dry_pairs * (sign(a.rain_probability - b.rain_probability) + 1) / 2)
        / nullif(sum(a.wet_pairs * b.dry_pairs), 0) AS auc
    FROM probability_levels a
    JOIN probability_levels b USING (model)
    GROUP BY model
)
SELECT model, t.rain_probability AS threshold,
    sum(if(l.rain_probability >= t.rain_probability, l.wet_pairs, 0)) / nullif(sum(l.wet_pairs), 0) AS hit_rate,
    sum(if(l.rain_probability >= t.rain_probability, l.dry_pairs, 0)) / nullif(sum(l.dry_pairs), 0)
        AS false_alarm_rate,
    auc
FROM probability_levels t
JOIN probability_levels l USING (model)
JOIN areas USING (model)
GROUP BY ALL
