-- uses: distinct_attempts
SELECT date_trunc('hour', run_ts) AS run_hour, feed, provider,
    count(DISTINCT (run_ts, city, station_id)) AS requests,
    count(DISTINCT (run_ts, city, station_id)) FILTER (is_answer) AS answered,
    count(*) FILTER (status = 200 AND attempt = 1) AS first_try, count(*) AS attempts,
    count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS transport_errors,
    answered / requests AS success_rate
FROM distinct_attempts
GROUP BY 1, 2, 3
