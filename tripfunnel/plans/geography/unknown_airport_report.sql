-- uses: clean_events, airport_dimension
SELECT iata_code,
       CASE WHEN lat IS NULL THEN 'no_position' WHEN countries IS NULL THEN 'not_cached'
            ELSE 'no_country' END AS problem,
       count(*) FILTER (is_origin) AS n_as_origin,
       count(*) FILTER (NOT is_origin) AS n_as_destination, count(DISTINCT user_id) AS n_users
FROM (
    SELECT origin AS iata_code, true AS is_origin, user_id FROM clean_events
    UNION ALL
    SELECT destination, false, user_id FROM clean_events
)
LEFT JOIN airport_dimension USING (iata_code)
WHERE iata_code IS NOT NULL AND coalesce(countries, 'NA') = 'NA'
GROUP BY ALL
