-- Each entry of a city's gauge list, on its country's network.
SELECT city, CAST(entry_no AS INTEGER) AS entry_no, provider, station_id
FROM (
    SELECT city, country, generate_subscripts(rainfall_stations, 1) AS entry_no,
        unnest(rainfall_stations) AS station_id
    FROM locations
)
JOIN (VALUES ('England', 'DEFRA'), ('Wales', 'NRW'), ('Scotland', 'SEPA')) networks(country, provider)
    USING (country)
WHERE station_id IS NOT NULL
