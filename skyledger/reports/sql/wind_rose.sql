-- uses: observed_winds
SELECT city, coalesce(nearest.point, 'CALM') AS sector, CAST(floor(wind_speed / 5) * 5 AS BIGINT) AS speed_band,
    count(*) AS observed, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM observed_winds
LEFT JOIN compass_points nearest ON nearest.bearing = round(direction / 22.5) % 16 * 22.5
WHERE wind_speed >= 0 AND (direction IS NOT NULL OR tidied = 'CALM')
GROUP BY 1, 2, 3
