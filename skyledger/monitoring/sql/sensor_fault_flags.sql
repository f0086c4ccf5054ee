-- uses: observation_series
WITH series AS (
    SELECT *,
        round(temperature - lag(temperature) OVER in_time, 6) AS over_previous,
        round(temperature - lead(temperature) OVER in_time, 6) AS over_next,
        lag(valid_at) OVER in_time >= valid_at - INTERVAL 2 HOUR
            AND lead(valid_at) OVER in_time <= valid_at + INTERVAL 2 HOUR AS flanked,
        row_number() OVER in_time - row_number() OVER (PARTITION BY city, temperature ORDER BY valid_at) AS streak
    FROM observation_series
    WHERE abs(temperature) <= 60
    WINDOW in_time AS (PARTITION BY city ORDER BY valid_at)
)
SELECT id, city, valid_at AS observed_at, temperature, 'range' AS fault
FROM observation_series
WHERE abs(temperature) > 60
UNION ALL
SELECT id, city, valid_at, temperature, 'spike'
FROM series
WHERE flanked AND (over_previous > 8 AND over_next > 8 OR over_previous < -8 AND over_next < -8)
UNION ALL
SELECT id, city, valid_at, temperature, 'frozen'
FROM series
QUALIFY count(*) OVER (PARTITION BY city, temperature, streak) >= 6
