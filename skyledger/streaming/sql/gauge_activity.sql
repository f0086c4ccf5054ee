-- uses: body_records
SELECT provider, station_id, last_polled, last_reading,
    coalesce(last_reading < last_polled - INTERVAL 3 HOUR, true) AS silent
FROM (
    SELECT provider, station_id, max(run_ts) AS last_polled
    FROM responses
    WHERE feed = 'rainfall' AND provider IN ('DEFRA', 'NRW', 'SEPA') AND station_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT provider, station_id, max(utc_time) AS last_reading FROM body_records WHERE feed = 'rainfall' GROUP BY ALL
) USING (provider, station_id)
