-- uses: settled_requests, body_verdicts
SELECT r.run_ts, r.city, r.feed, r.provider, r.station_id,
    CASE WHEN e.feed IS NULL THEN 'unknown_feed' WHEN NOT answered THEN 'no_success' ELSE v.reason END AS reason,
    attempts
FROM settled_requests r
LEFT JOIN endpoints e ON r.feed = e.feed AND r.provider = e.provider
LEFT JOIN body_verdicts v
    ON r.run_ts = v.run_ts AND r.city = v.city AND r.feed = v.feed AND r.provider = v.provider
    AND r.station_id IS NOT DISTINCT FROM v.station_id
WHERE e.feed IS NULL OR NOT answered OR v.reason IS NOT NULL
