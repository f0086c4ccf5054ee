-- uses: distinct_attempts
SELECT run_ts, city, feed, provider, station_id, attempt, body
FROM distinct_attempts
WHERE is_answer
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_ts, city, feed, provider, station_id)
