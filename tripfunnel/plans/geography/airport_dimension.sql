WITH points AS (
    SELECT DISTINCT iata_code, lat, lon
    FROM airport_points
    WHERE iata_code <> '' AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), airports AS (
    SELECT iata_code, list({'lat': lat, 'lon': lon} ORDER BY lat, lon) AS lat_lon,
           count(*) AS n_points, avg(lat) AS lat, avg(lon) AS lon
    FROM points
    GROUP BY iata_code
), spreads AS (
    SELECT iata_code, least(1, max(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS h
    FROM points AS a
    JOIN points AS b USING (iata_code)
    GROUP BY iata_code
), answers AS (
    SELECT iata_code, coalesce(nullif(countries, ''), 'NA') AS countries FROM country_cache
)
SELECT iata_code, lat_lon, n_points, 2 * 6373 * atan2(sqrt(h), sqrt(1 - h)) AS max_distance,
       lat, lon, countries
FROM airports
JOIN spreads USING (iata_code)
LEFT JOIN answers USING (iata_code)
