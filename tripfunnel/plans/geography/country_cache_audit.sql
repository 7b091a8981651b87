-- uses: refresh_country_lookup
SELECT iata_code, cached.countries AS cached_country, fresh.countries AS nearest_country,
       place_id, distance_km
FROM country_cache AS cached
JOIN refresh_country_lookup AS fresh USING (iata_code)
WHERE cached.countries NOT IN ('', 'NA', fresh.countries) AND fresh.countries <> 'NA'
