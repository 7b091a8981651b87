-- The km from every airport to every airport.
-- uses: airport_dimension
SELECT from_code, to_code, 2 * 6373 * atan2(sqrt(h), sqrt(1 - h)) AS km
FROM (
    SELECT a.iata_code AS from_code, b.iata_code AS to_code,
        least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2) AS h
    FROM airport_dimension AS a, airport_dimension AS b
)
