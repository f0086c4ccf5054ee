-- uses: newest_hourly
SELECT * EXCLUDE (east, north),
    if(sqrt(east ^ 2 + north ^ 2) >= 0.000001, round((degrees(atan2(east, north)) + 360) % 360, 3) % 360, NULL)
        AS wind_direction
FROM (
    SELECT city, valid_at, count(*) AS models, round(avg(temperature), 9) AS mean_temperature,
        max(temperature) - min(temperature) AS temperature_spread,
        avg(rain_probability) FILTER (rain_probability BETWEEN 0 AND 100) AS rain_probability,
        sum(sin(radians(wind_direction))) AS east, sum(cos(radians(wind_direction))) AS north
    FROM newest_hourly
    GROUP BY ALL
)
