-- uses: probability_pairs
SELECT model, lead_hours // 6 * 6 AS lead_band, count(*) AS pairs, avg(wet) AS wet_share,
    avg((rain_probability / 100 - wet) ^ 2) AS brier, 1 - brier / nullif(wet_share * (1 - wet_share), 0) AS skill
FROM probability_pairs
GROUP BY 1, 2
