-- uses: distinct_attempts
SELECT run_ts, city, feed, provider, station_id, bool_or(is_answer) AS answered, count(*) AS attempts
FROM distinct_attempts
GROUP BY ALL
