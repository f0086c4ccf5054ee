-- uses: forecast_pairs, observed_winds
SELECT model, lead_hours, count(speed) AS speed_pairs, avg(speed) AS speed_mae, count(angle) AS direction_pairs,
    avg(angle) AS direction_mae
FROM (
    SELECT model, lead_hours,
        if(p.wind_speed >= 0 AND o.wind_speed >= 0,
            abs(p.wind_speed / if(model = 'MetOffice', 1, 3.6) - o.wind_speed), NULL) AS speed,
        if(p.wind_direction BETWEEN 0 AND 360, 180 - abs(180 - abs(p.wind_direction - o.direction)), NULL) AS angle
    FROM forecast_pairs p
    JOIN observed_winds o ON o.id = p.observed_id
)
GROUP BY ALL
