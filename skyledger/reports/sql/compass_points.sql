-- The sixteen points of the compass and their bearings.
SELECT unnest(points) AS point, (generate_subscripts(points, 1) - 1) * CAST(22.5 AS DOUBLE) AS bearing
FROM (SELECT string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ') AS points)
