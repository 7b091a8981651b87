-- uses: labelled_events, airport_dimension
SELECT date_trunc('hour', ts) AS hour_start, coalesce(countries, 'UNKNOWN') AS destination_country,
       sum(1 - booked)::BIGINT AS n_searches, sum(booked)::BIGINT AS n_booked,
       avg(booked) AS booking_rate
FROM labelled_events
LEFT JOIN airport_dimension ON iata_code = destination
GROUP BY ALL
