-- uses: clean_events, airport_dimension, shared_vocabularies
WITH codes AS (
    SELECT code.term, code.term_id, lat, lon, country.term_id AS country_id
    FROM shared_vocabularies AS code
    LEFT JOIN airport_dimension ON iata_code = code.term
    LEFT JOIN shared_vocabularies AS country
        ON country.vocabulary = 'country' AND country.term = countries
    WHERE code.vocabulary = 'airport'
)
SELECT seq, ts, CASE event_type WHEN 'search' THEN 0 WHEN 'book' THEN 1 END AS event_type, user_id,
       date_from, date_to, o.term_id AS origin, d.term_id AS destination, num_adults, num_children,
       o.lat AS lat_origin, o.lon AS lon_origin, o.country_id AS countries_origin,
       d.lat AS lat_destination, d.lon AS lon_destination, d.country_id AS countries_destination
FROM clean_events AS e
LEFT JOIN codes AS o ON o.term = e.origin
LEFT JOIN codes AS d ON d.term = e.destination
