-- Each table gets one row without an id, which counts for nothing but lists the columns of an empty table.
WITH cells AS (
    SELECT 'observations' AS table_name, id, column_name, value
    FROM (FROM observations UNION ALL BY NAME SELECT NULL AS id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (temperature, wind_speed, max_rainfall, min_rainfall, avg_rainfall))
    UNION ALL
    SELECT 'hourly_forecast', id, column_name, value
    FROM (FROM hourly_forecast UNION ALL BY NAME SELECT NULL AS id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (temperature, wind_speed, wind_direction, rain_probability, rain_volume))
    UNION ALL
    SELECT 'daily_forecast', id, column_name, value
    FROM (FROM daily_forecast UNION ALL BY NAME SELECT NULL AS id) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            min_temperature, max_temperature, wind_speed, wind_direction, rain_probability, rain_volume))
)
SELECT table_name, column_name, count(id) AS row_count, count(id) - count(value) AS null_count,
    count(*) FILTER (CASE
        WHEN column_name LIKE '%temperature' THEN abs(value) > 60
        WHEN column_name = 'wind_direction' THEN value NOT BETWEEN 0 AND 360
        WHEN column_name = 'rain_probability' THEN value NOT BETWEEN 0 AND 100
        ELSE value < 0
    END) AS out_of_range,
    min(value) AS lowest, max(value) AS highest
FROM cells
GROUP BY ALL
