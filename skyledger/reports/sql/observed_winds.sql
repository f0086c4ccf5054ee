-- uses: observation_series, compass_points
SELECT o.*, upper(trim(wind_direction, ' ')) AS tidied, point,
    coalesce(bearing, CASE
        WHEN regexp_full_match(tidied, '[-+]?[0-9.]+') AND TRY_CAST(tidied AS DOUBLE) BETWEEN 0 AND 360
        THEN TRY_CAST(tidied AS DOUBLE)
    END) AS direction
FROM observation_series o
LEFT JOIN compass_points ON point = upper(trim(wind_direction, ' '))
