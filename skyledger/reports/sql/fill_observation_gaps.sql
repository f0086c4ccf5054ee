-- uses: observation_series
WITH known AS (
    SELECT city, valid_at, temperature FROM observation_series WHERE abs(temperature) <= 60
),
hours AS (
    SELECT city, unnest(generate_series(date_trunc('hour', min(valid_at)), max(valid_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM known
    GROUP BY city
),
bracketed AS (
    SELECT h.city, hour_start, a.temperature AS before, b.temperature AS after,
        (epoch(hour_start) - epoch(a.valid_at)) / (epoch(b.valid_at) - epoch(a.valid_at)) AS progress,
        CASE
            WHEN a.valid_at = hour_start THEN 'observed'
            WHEN b.valid_at <= a.valid_at + INTERVAL 6 HOUR THEN 'interpolated'
            ELSE 'missing'
        END AS origin
    FROM hours h
    ASOF JOIN known a ON h.city = a.city AND h.hour_start >= a.valid_at
    ASOF JOIN known b ON h.city = b.city AND h.hour_start <= b.valid_at
)
SELECT city, hour_start,
    CASE origin
        WHEN 'observed' THEN before
        WHEN 'interpolated' THEN round(before + (after - before) * progress, 9)
    END AS temperature,
    origin
FROM bracketed
