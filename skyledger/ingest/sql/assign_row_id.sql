-- uses: observation_rows, hourly_rows, daily_rows
SELECT table_name, run_ts, city, model, record_no,
    coalesce(highest, 0) + row_number() OVER (
        PARTITION BY table_name ORDER BY run_ts, city, model = 'MetOffice', model, record_no
    ) AS id
FROM (
    SELECT 'observations' AS table_name, run_ts, city, (SELECT max(id) FROM observations) AS highest
    FROM observation_rows
    UNION ALL BY NAME
    SELECT 'hourly_forecast' AS table_name, *, (SELECT max(id) FROM hourly_forecast) AS highest FROM hourly_rows
    UNION ALL BY NAME
    SELECT 'daily_forecast' AS table_name, *, (SELECT max(id) FROM daily_forecast) AS highest FROM daily_rows
)
