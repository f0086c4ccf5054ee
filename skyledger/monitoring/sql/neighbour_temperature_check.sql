-- uses: observation_series, city_coordinates
WITH nearest AS (
    SELECT a.city, b.city AS neighbour, round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))) AS metres
    FROM city_coordinates a
    JOIN city_coordinates b ON a.city <> b.city
    QUALIFY row_number() OVER (PARTITION BY a.city ORDER BY metres, b.city) <= 5
)
SELECT own.id, own.city, own.valid_at AS observed_at, own.temperature,
    CAST(count(other.temperature) AS INTEGER) AS neighbours, median(other.temperature) AS neighbour_median
FROM observation_series own
JOIN nearest ON nearest.city = own.city
JOIN observation_series other ON other.city = nearest.neighbour AND other.valid_at = own.valid_at
GROUP BY ALL
HAVING neighbours >= 3 AND round(abs(own.temperature - neighbour_median), 6) > 8
