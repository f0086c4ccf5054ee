-- uses: observation_series, city_coordinates
SELECT date_trunc('hour', valid_at) AS hour_start, CAST(floor(2 * lat) AS INTEGER) AS lat_index,
    CAST(floor(2 * lon) AS INTEGER) AS lon_index
FROM observation_series
JOIN city_coordinates USING (city)
GROUP BY ALL
HAVING avg(CAST(max_rainfall > 0 AS INTEGER)) > 0.5
