-- uses: settled_requests, route_stations
WITH plan AS (
    SELECT city, feed, provider, NULL AS station_id
    FROM locations, endpoints
    WHERE feed IN ('hourly', 'daily', 'observation')
    UNION
    SELECT city, 'rainfall', provider, station_id FROM route_stations
),
planned AS (
    SELECT * FROM (SELECT DISTINCT run_ts, city FROM responses) JOIN plan USING (city)
)
SELECT coalesce(p.run_ts, r.run_ts) AS run_ts, coalesce(p.city, r.city) AS city, coalesce(p.feed, r.feed) AS feed,
    coalesce(p.provider, r.provider) AS provider, coalesce(p.station_id, r.station_id) AS station_id,
    CASE
        WHEN p.city IS NULL THEN 'unplanned'
        WHEN r.city IS NULL THEN 'missing'
        WHEN answered THEN 'answered'
        ELSE 'failed'
    END AS outcome,
    coalesce(r.attempts, 0) AS attempts
FROM planned p
FULL JOIN settled_requests r
    ON p.run_ts = r.run_ts AND p.city = r.city AND p.feed = r.feed AND p.provider = r.provider
    AND p.station_id IS NOT DISTINCT FROM r.station_id
