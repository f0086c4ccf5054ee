SELECT 'observations' AS table_name, id, city, copies
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM observations GROUP BY ALL)
UNION ALL
SELECT 'hourly_forecast', id, city, copies
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM hourly_forecast GROUP BY ALL)
UNION ALL
SELECT 'daily_forecast', id, city, copies
FROM (SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM daily_forecast GROUP BY ALL)
