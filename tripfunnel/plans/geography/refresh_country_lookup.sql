-- uses: airport_dimension
WITH nearest AS (
    SELECT iata_code, country, place_id,
        least(1, sin(radians(p.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - a.lon) / 2) ^ 2) AS h,
        2 * 6373 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
    FROM airport_dimension AS a
    JOIN geo_places AS p ON p.lat BETWEEN a.lat - 2 AND a.lat + 2
    WHERE country <> '' AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY distance_km, place_id) = 1
        AND distance_km <= 200
)
SELECT iata_code, lat, lon, coalesce(country, 'NA') AS countries, place_id, distance_km
FROM airport_dimension
LEFT JOIN nearest USING (iata_code)
