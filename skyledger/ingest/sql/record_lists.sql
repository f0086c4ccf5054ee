-- uses: successful_responses
-- Each answer with its list of records. For OpenMeteo that is the list of times, beside `arrays`.
WITH documents AS (
    SELECT * EXCLUDE (attempt, body),
        -- A numeric wind direction is text too, and keeps its spelling.
        CAST(regexp_replace(if(json_valid(body), body, NULL),
            '("wind_direction":\s*)([-0-9][-+.0-9eE]*)', '\1"\2"', 'g') AS JSON) AS document,
        provider IN ('OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR') AS is_open_meteo
    FROM successful_responses
)
SELECT * EXCLUDE (document), document IS NULL AS is_malformed,
    CASE
        WHEN feed = 'hourly' AND is_open_meteo THEN document -> '$.hourly.time[*]'
        WHEN feed = 'daily' AND is_open_meteo THEN document -> '$.daily.time[*]'
        WHEN feed = 'hourly' AND provider = 'AccuWeather' THEN document -> '$[*]'
        WHEN feed = 'daily' AND provider = 'AccuWeather' THEN document -> '$.DailyForecasts[*]'
        WHEN feed IN ('hourly', 'daily') AND provider = 'MetOffice'
            THEN document -> '$.features[0].properties.timeSeries[*]'
        WHEN feed = 'observation' AND provider = 'MetOffice' THEN document -> '$[*]'
        WHEN feed = 'rainfall' AND provider = 'DEFRA' THEN document -> '$.items[*]'
        WHEN feed = 'rainfall' AND provider = 'NRW' THEN document -> '$.parameterReadings[*]'
        WHEN feed = 'rainfall' AND provider = 'SEPA' THEN document -> '$[*]'
    END AS records,
    CASE
        WHEN feed = 'hourly' AND is_open_meteo THEN json_extract(document -> '$.hourly', [
            'temperature_2m', 'wind_speed_10m', 'wind_direction_10m', 'precipitation_probability', 'rain'])
        WHEN feed = 'daily' AND is_open_meteo THEN json_extract(document -> '$.daily', [
            'temperature_2m_min', 'temperature_2m_max', 'wind_speed_10m_max', 'wind_direction_10m_dominant',
            'precipitation_probability_max', 'rain_sum'])
    END AS arrays
FROM documents
