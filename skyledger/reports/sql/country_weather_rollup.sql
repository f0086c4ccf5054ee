-- uses: observation_series
SELECT ['country_day', 'country', 'day', 'all'][grouping(country, valid_date) + 1] AS grain, country, valid_date,
    count(DISTINCT city) AS cities, count(*) AS observed,
    avg(temperature) FILTER (abs(temperature) <= 60) AS mean_temperature,
    avg(CAST(max_rainfall > 0 AS INTEGER)) AS wet_share
FROM observation_series
LEFT JOIN locations USING (city)
GROUP BY CUBE (country, valid_date)
