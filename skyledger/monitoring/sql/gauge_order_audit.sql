-- uses: body_records
WITH bodies AS (
    SELECT provider, station_id, bool_or(utc_time < previous) AS unordered,
        date_sub('minute', max(utc_time) FILTER (record_no >= size - 4), max(utc_time)) AS lag
    FROM (
        SELECT *, lag(utc_time) OVER (PARTITION BY run_ts, city, provider, station_id ORDER BY record_no) AS previous
        FROM body_records
        WHERE feed = 'rainfall'
    )
    GROUP BY run_ts, city, provider, station_id
    HAVING count(utc_time) = count(*)
)
SELECT provider, station_id, count(*) AS bodies, count(*) FILTER (unordered) AS unordered_bodies,
    count(*) FILTER (lag > 0) AS stale_bodies, max(lag) AS max_lag_minutes
FROM bodies
GROUP BY ALL
