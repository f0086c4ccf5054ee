-- uses: distinct_attempts
SELECT time_bucket(INTERVAL 15 MINUTE, landed_at) - to_minutes(earlier) AS window_start, feed, provider,
    count(*) AS attempts, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (landed_at > run_ts + INTERVAL 30 MINUTE) AS late_attempts, max(elapsed_ms) AS slowest_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM distinct_attempts)
GROUP BY ALL
