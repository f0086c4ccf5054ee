-- uses: forecast_request_plan, observation_request_plan, distinct_attempts
SELECT p.city, p.feed, p.provider, p.station_id, url, params, credential_header,
    if(p.provider = 'AccuWeather', 'Bearer ', '') AS credential_prefix,
    CASE p.provider
        WHEN 'MetOffice' THEN ['accept: application/json'] WHEN 'NRW' THEN ['Cache-Control: no-cache'] ELSE []
    END AS headers,
    max(run_ts) AS last_answered
FROM (FROM forecast_request_plan UNION ALL BY NAME FROM observation_request_plan) p
LEFT JOIN (FROM distinct_attempts WHERE is_answer AND run_ts < TIMESTAMP '2024-10-27 02:00:00') a
    ON a.city = p.city AND a.feed = p.feed AND a.provider = p.provider
    AND a.station_id IS NOT DISTINCT FROM p.station_id
GROUP BY ALL
HAVING last_answered IS NULL OR last_answered < TIMESTAMP '2024-10-27 01:00:00'
