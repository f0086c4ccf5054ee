-- The last stored observation of each city and moment.
SELECT *, valid_date + CAST(valid_time AS TIME) AS valid_at
FROM observations
WHERE city IS NOT NULL AND valid_at IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY city, valid_date, valid_time)
