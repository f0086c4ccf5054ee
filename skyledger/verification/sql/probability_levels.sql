-- uses: probability_pairs
SELECT model, rain_probability, count(*) AS pairs, count(*) FILTER (wet = 1) AS wet_pairs,
    count(*) FILTER (wet = 0) AS dry_pairs
FROM probability_pairs
GROUP BY ALL
