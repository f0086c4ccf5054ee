WITH wet AS (
    SELECT city, valid_date + CAST(valid_time AS TIME) AS moment, max(max_rainfall) AS rainfall
    FROM observations
    WHERE max_rainfall > 0 AND city IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, moment >= lag(moment) OVER (PARTITION BY city ORDER BY moment) + INTERVAL 3 HOUR AS after_break
    FROM wet
)
SELECT city, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS wet_moments,
    max(rainfall) AS peak_rainfall
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY city ORDER BY moment) AS spell FROM marked)
GROUP BY city, spell
