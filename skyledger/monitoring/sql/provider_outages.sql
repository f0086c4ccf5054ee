-- uses: settled_requests
-- The failed requests of one outage are those that share the next answered run.
SELECT city, feed, provider, station_id, min(run_ts) AS first_run, max(run_ts) AS last_run,
    count(*) AS failed_runs, recovered_at
FROM (
    SELECT *, min(if(answered, run_ts, NULL))
        OVER (PARTITION BY city, feed, provider, station_id ORDER BY run_ts DESC) AS recovered_at
    FROM settled_requests
)
WHERE NOT answered
GROUP BY ALL
HAVING count(*) >= 2
