-- uses: probability_levels
-- Isotonic regression by its max-min formula over all spans of levels.
WITH spans AS (
    SELECT model, low.rain_probability AS low, high.rain_probability AS high,
        sum(high.wet_pairs) OVER so_far / sum(high.pairs) OVER so_far AS share
    FROM probability_levels low
    JOIN probability_levels high USING (model)
    WHERE high.rain_probability >= low.rain_probability
    WINDOW so_far AS (PARTITION BY model, low.rain_probability ORDER BY high.rain_probability)
),
floors AS (
    SELECT model, high AS rain_probability, min(share) OVER (PARTITION BY model, low ORDER BY high DESC) AS lowest
    FROM spans
)
SELECT model, rain_probability, pairs, wet_pairs, max(lowest) AS calibrated
FROM probability_levels
JOIN floors USING (model, rain_probability)
GROUP BY ALL
