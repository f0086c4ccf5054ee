WITH names AS (
    SELECT 'observations' AS table_name, city, count(*) AS row_count FROM observations GROUP BY city
    UNION ALL
    SELECT 'hourly_forecast', city, count(*) FROM hourly_forecast GROUP BY city
    UNION ALL
    SELECT 'daily_forecast', city, count(*) FROM daily_forecast GROUP BY city
),
matched AS (
    SELECT *, (SELECT list(l.city) FROM locations l WHERE lower(trim(l.city, ' ')) = lower(trim(n.city, ' '))) AS alike
    FROM names n
)
SELECT table_name, city, if(len(alike) = 1, alike[1], city) AS new_city,
    CASE
        WHEN list_contains(alike, city) THEN 'exact'
        WHEN len(alike) = 1 THEN 'repaired'
        WHEN len(alike) > 1 THEN 'ambiguous'
        ELSE 'unknown'
    END AS outcome,
    row_count
FROM matched
