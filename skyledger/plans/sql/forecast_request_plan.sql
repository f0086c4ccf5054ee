WITH requests AS (
    SELECT *, ['latitude=' || latitude, 'longitude=' || longitude] AS place
    FROM locations, endpoints
    WHERE feed IN ('hourly', 'daily')
)
SELECT city, feed, provider,
    base_url || CASE provider
        WHEN 'MetOffice' THEN feed
        WHEN 'AccuWeather' THEN if(feed = 'hourly', 'hourly/12hour/', 'daily/5day/') || locationkey
        ELSE ''
    END AS url,
    list_sort(list_distinct(CASE provider
        WHEN 'MetOffice' THEN place || ['excludeParameterMetadata=true', 'includeLocationName=true']
        WHEN 'AccuWeather' THEN ['details=true', 'metric=true']
        ELSE place || [if(provider = 'OpenMeteo-ECMWF', 'models=ecmwf_ifs', 'models=gfs_seamless')] || if(
            feed = 'hourly',
            ['forecast_days=2',
                'hourly=temperature_2m,precipitation_probability,rain,wind_speed_10m,wind_direction_10m'],
            ['forecast_days=14',
                'daily=temperature_2m_max,temperature_2m_min,precipitation_probability_max,rain_sum,'
                || 'wind_speed_10m_max,wind_direction_10m_dominant'])
    END)) AS params,
    credential_header
FROM requests
