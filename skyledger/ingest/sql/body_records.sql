-- uses: record_lists
-- One row per record, with its time and its measures in the order of the feed's table.
WITH records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, len(records) AS size,
        CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_no
    FROM record_lists
),
texts AS (
    SELECT run_ts, city, feed, provider, station_id, record_no, size, record ->> '$.wind_direction' AS label,
        CASE
            WHEN is_open_meteo THEN record ->> '$'
            WHEN feed = 'observation' THEN record ->> '$.datetime'
            WHEN provider = 'AccuWeather' THEN record ->> if(feed = 'hourly', '$.DateTime', '$.Date')
            WHEN provider = 'DEFRA' THEN record ->> '$.dateTime'
            WHEN provider = 'SEPA' THEN record ->> '$.Timestamp'
            ELSE record ->> '$.time'
        END AS time_text,
        CASE
            WHEN is_open_meteo THEN [json_extract_string(measure, record_no) FOR measure IN arrays]
            WHEN feed = 'observation' THEN record ->> ['temperature', 'wind_speed']
            WHEN provider = 'SEPA' THEN record ->> ['Value']
            WHEN feed = 'rainfall' THEN record ->> ['value']
            WHEN feed = 'hourly' AND provider = 'AccuWeather' THEN record ->> [
                '$.Temperature.Value', '$.Wind.Speed.Value', '$.Wind.Direction.Degrees', '$.RainProbability',
                '$.Rain.Value']
            WHEN provider = 'AccuWeather' THEN record ->> [
                '$.Temperature.Minimum.Value', '$.Temperature.Maximum.Value', '$.Day.Wind.Speed.Value',
                '$.Day.Wind.Direction.Degrees', '$.Day.RainProbability', '$.Day.Rain.Value']
            WHEN feed = 'hourly' THEN record ->> [
                'screenTemperature', 'windSpeed10m', 'windDirectionFrom10m', 'probOfPrecipitation',
                'totalPrecipAmount']
            ELSE record ->> [
                'nightMinScreenTemperature', 'dayMaxScreenTemperature', 'midday10MWindSpeed',
                'midday10MWindDirection', 'dayProbabilityOfPrecipitation', 'nightProbabilityOfPrecipitation']
        END AS measure_texts
    FROM records
)
SELECT *,
    if(provider = 'SEPA',
        try_strptime(time_text, '%d/%m/%Y %H:%M:%S'),
        try_strptime(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', ''),
            ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S.%f'])) AS written_time,
    written_time - coalesce(TRY_CAST(regexp_extract(time_text, '\+(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
        + coalesce(TRY_CAST(regexp_extract(time_text, '-(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
        AS utc_time,
    [if(isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) FOR text IN measure_texts] AS measures,
    list_count(measures) < len([text FOR text IN measure_texts IF text <> 'NaN']) AS has_bad_value
FROM texts
