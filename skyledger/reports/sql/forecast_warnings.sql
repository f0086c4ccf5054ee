-- uses: newest_hourly
WITH hazards AS (
    SELECT city, model, valid_at, 'frost' AS hazard, temperature AS value FROM newest_hourly WHERE temperature <= 0
    UNION ALL
    SELECT city, model, valid_at, 'heavy_rain', rain_volume FROM newest_hourly WHERE rain_volume >= 4
    UNION ALL
    SELECT city, model, valid_at, 'gale', wind_speed
    FROM newest_hourly
    WHERE wind_speed >= if(model = 'MetOffice', 17, 61.2)
),
marked AS (
    SELECT *, valid_at > lag(valid_at) OVER (PARTITION BY city, model, hazard ORDER BY valid_at) + INTERVAL 1 HOUR
        AS after_break
    FROM hazards
)
SELECT city, model, hazard, min(valid_at) AS starts_at, max(valid_at) AS ends_at, count(*) AS moments,
    if(hazard = 'frost', min(value), max(value)) AS peak
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY city, model, hazard ORDER BY valid_at) AS period
    FROM marked
)
GROUP BY city, model, hazard, period
