-- uses: body_records
SELECT *
FROM (
    SELECT city, CAST(written_time AS DATE) AS valid_date, strftime(written_time, '%H:%M:%S') AS valid_time,
        measures[1] AS temperature, measures[2] AS wind_speed, label AS wind_direction, run_ts
    FROM body_records
    WHERE feed = 'observation' AND written_time IS NOT NULL AND NOT has_bad_value
    QUALIFY row_number() OVER (PARTITION BY city, written_time ORDER BY run_ts DESC, record_no DESC) = 1
)
ANTI JOIN observations USING (city, valid_date, valid_time)
