-- uses: successful_responses
WITH streaks AS (
    SELECT city, feed, provider, body, count(*) AS size
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city, feed, provider ORDER BY run_ts)
            - row_number() OVER (PARTITION BY city, feed, provider, body ORDER BY run_ts) AS streak
        FROM successful_responses
        WHERE feed IN ('hourly', 'daily') AND body IS NOT NULL
    )
    GROUP BY city, feed, provider, body, streak
)
SELECT city, feed, provider, CAST(sum(size) AS BIGINT) AS polls, CAST(sum(size - 1) AS BIGINT) AS unchanged,
    count(DISTINCT body) AS distinct_bodies, max(size) AS longest_streak
FROM streaks
GROUP BY ALL
