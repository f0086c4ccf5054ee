-- uses: body_verdicts
SELECT r.*
FROM body_records r
JOIN body_verdicts v
    ON r.run_ts = v.run_ts AND r.city = v.city AND r.feed = v.feed AND r.provider = v.provider
    AND r.station_id IS NOT DISTINCT FROM v.station_id
WHERE v.reason IS NULL
