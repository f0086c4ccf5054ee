-- uses: observation_series
SELECT city, last_seen, next_seen,
    len(range(date_trunc('hour', last_seen) + INTERVAL 1 HOUR, next_seen, INTERVAL 1 HOUR)) AS missing_hours
FROM (
    SELECT city, valid_at AS last_seen, lead(valid_at) OVER (PARTITION BY city ORDER BY valid_at) AS next_seen
    FROM observation_series
)
WHERE next_seen >= last_seen + INTERVAL 2 HOUR
