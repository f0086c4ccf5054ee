-- uses: distinct_attempts
SELECT run_ts, count(DISTINCT city) AS cities, count(DISTINCT (city, feed, provider, station_id)) AS requests,
    count(*) AS attempts,
    CAST(sum(coalesce(elapsed_ms, 0) + if(retried AND status IS DISTINCT FROM 200, 10000, 0)) AS BIGINT) AS spent_ms,
    spent_ms > 300000 AS over_limit, count(*) FILTER (retried AND attempt = 5 AND NOT answered) AS exhausted
FROM (
    SELECT *, feed IN ('hourly', 'daily') AS retried,
        bool_or(is_answer) OVER (PARTITION BY run_ts, city, feed, provider, station_id) AS answered
    FROM distinct_attempts
)
GROUP BY run_ts
