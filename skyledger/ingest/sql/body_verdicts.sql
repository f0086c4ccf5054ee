-- uses: body_records
-- Each answer with the reason why its body loads nothing, or null.
WITH faults AS (
    SELECT run_ts, city, feed, provider, station_id,
        bool_or(feed <> 'rainfall' AND time_text IS NOT NULL AND written_time IS NULL) AS bad_time,
        bool_or(has_bad_value OR feed = 'rainfall' AND measures[1] IS NULL) AS bad_value
    FROM body_records
    WHERE record_no >= CASE feed WHEN 'observation' THEN size - 1 WHEN 'rainfall' THEN size - 4 ELSE 0 END
    GROUP BY ALL
)
SELECT r.run_ts, r.city, r.feed, r.provider, r.station_id,
    CASE
        WHEN is_malformed THEN 'malformed_json'
        WHEN coalesce(len(records), 0) = 0 THEN 'no_records'
        WHEN list_bool_or([json_array_length(a) <> len(records) FOR a IN arrays IF json_type(a) = 'ARRAY'])
            THEN 'ragged_arrays'
        WHEN bad_time THEN 'bad_time'
        WHEN bad_value THEN 'bad_value'
    END AS reason
FROM record_lists r
LEFT JOIN faults f
    ON r.run_ts = f.run_ts AND r.city = f.city AND r.feed = f.feed AND r.provider = f.provider
    AND r.station_id IS NOT DISTINCT FROM f.station_id
