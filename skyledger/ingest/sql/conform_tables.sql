WITH lines AS (
    SELECT line_id, target_table, CAST(if(json_valid(row_json), row_json, NULL) AS JSON) AS j,
        target_table = 'observations' AS observed, target_table = 'daily_forecast' AS daily
    FROM legacy_rows
    WHERE target_table IN ('observations', 'hourly_forecast', 'daily_forecast')
),
texts AS (
    SELECT *, j ->> 'Date' AS date_text, if(daily, NULL, j ->> 'Time') AS time_text,
        if(observed, NULL, j ->> 'ForecastTaken') AS taken_text,
        [
            if(daily, NULL, j ->> 'Temperature'), if(daily, j ->> 'MinTemperature', NULL),
            if(daily, j ->> 'MaxTemperature', NULL), j ->> 'WindSpeed', if(observed, NULL, j ->> 'WindDirection'),
            if(observed, NULL, j ->> 'RainProbability'), if(observed, NULL, j ->> 'RainVolume'),
            if(observed, j ->> 'MaxRainfall', NULL), if(observed, j ->> 'MinRainfall', NULL),
            if(observed, j ->> 'AvgRainfall', NULL)
        ] AS number_texts,
        [TRY_CAST(text AS DOUBLE) FOR text IN number_texts] AS n
    FROM lines
    WHERE json_type(j) = 'OBJECT'
)
SELECT line_id, target_table, TRY_CAST(date_text AS DATE) AS valid_date, left(time_text, 8) AS valid_time,
    j ->> 'city' AS city, if(observed, NULL, coalesce(j ->> 'model', j ->> 'Model', j ->> 'Source')) AS model,
    TRY_CAST(taken_text AS TIMESTAMP) AS forecast_taken, n[1] AS temperature, n[2] AS min_temperature,
    n[3] AS max_temperature, n[4] AS wind_speed, n[5] AS wind_direction,
    if(observed, j ->> 'WindDirection', NULL) AS wind_direction_text, n[6] AS rain_probability,
    n[7] AS rain_volume, n[8] AS max_rainfall, n[9] AS min_rainfall, n[10] AS avg_rainfall
FROM texts
WHERE list_count(n) = list_count(number_texts)
    AND (date_text IS NULL OR valid_date IS NOT NULL)
    AND (time_text IS NULL OR TRY_CAST(time_text AS TIME) IS NOT NULL)
    AND (taken_text IS NULL OR forecast_taken IS NOT NULL)
