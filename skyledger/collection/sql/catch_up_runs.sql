-- uses: weather_rows
-- Every hour-01 run has its own total, and a daily row keeps that of the last run that reached it.
WITH overwrites AS (
    SELECT as_of, CAST(as_of AS DATE) - 1 AS day, (
        SELECT fsum(rain)
        FROM weather_rows
        WHERE table_name = 'hourly_forecast' AND model = 'MetOffice' AND valid_date = CAST(as_of AS DATE) - 1
            AND (run_ts IS NULL OR run_ts <= as_of) AND (expires IS NULL OR expires >= as_of)
    ) AS total
    FROM (SELECT DISTINCT run_ts AS as_of FROM responses WHERE hour(run_ts) = 1)
    QUALIFY as_of = max(as_of) OVER (PARTITION BY CAST(as_of AS DATE))
)
SELECT table_name, city, model, valid_date, count(*) AS row_count, max(temperature) AS top_temperature,
    sum(if(table_name = 'daily_forecast' AND coalesce(run_ts, as_of) <= as_of, total, rain)) AS rain_sum
FROM weather_rows
LEFT JOIN overwrites ON valid_date = day
WHERE (expires < (SELECT max(run_ts) FROM responses)) IS NOT TRUE
GROUP BY ALL
