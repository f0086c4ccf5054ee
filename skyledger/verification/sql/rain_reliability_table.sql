-- uses: probability_pairs
SELECT model, CAST(least(floor(rain_probability / 10), 9) * 10 AS INTEGER) AS probability_band, count(*) AS pairs,
    count(*) FILTER (wet = 1) AS wet_pairs, avg(rain_probability) AS mean_probability, 100 * avg(wet) AS wet_percent
FROM probability_pairs
GROUP BY ALL
