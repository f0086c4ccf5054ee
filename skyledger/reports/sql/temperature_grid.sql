-- uses: observation_series, city_coordinates
WITH near_rows AS MATERIALIZED (
    SELECT * FROM city_coordinates JOIN range(-360, 361) r(lat_index) ON abs(lat_index / 4 - lat) < 0.5
),
distances AS (
    SELECT city, lat_index, lon_index, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(lat_index / 4 - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(lat_index / 4)) * sin(radians(lon_index / 4 - lon) / 2) ^ 2))) AS km
    FROM near_rows, range(-720, 720) c(lon_index)
),
means AS (
    SELECT city, valid_date, avg(temperature) AS mean
    FROM observation_series
    WHERE abs(temperature) <= 60
    GROUP BY ALL
)
SELECT valid_date, CAST(lat_index AS INTEGER) AS lat_index, CAST(lon_index AS INTEGER) AS lon_index,
    count(*) AS cities, sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM means
JOIN distances USING (city)
WHERE km <= 30
GROUP BY ALL
