-- uses: wet_cells
-- Flood each system from every cell that touches no earlier one; the first cell is among those.
WITH RECURSIVE cells AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, lat_index, lon_index) AS cell FROM wet_cells
),
touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM (SELECT *, hour_start + to_hours(unnest([-1, 0, 1])) AS near_hour FROM cells) a
    JOIN cells b ON b.hour_start = a.near_hour
    WHERE abs(a.lat_index - b.lat_index) <= 1 AND abs(a.lon_index - b.lon_index) <= 1
),
flooded(cell, source) AS (
    SELECT cell, cell FROM touching GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT other, source FROM flooded JOIN touching USING (cell)
)
SELECT c.hour_start, c.lat_index, c.lon_index, s.hour_start AS system_start, s.lat_index AS system_lat,
    s.lon_index AS system_lon, count(*) OVER (PARTITION BY s.cell) AS system_cells
FROM cells c
JOIN (SELECT cell, min(source) AS source FROM flooded GROUP BY cell) f USING (cell)
JOIN cells s ON s.cell = f.source
