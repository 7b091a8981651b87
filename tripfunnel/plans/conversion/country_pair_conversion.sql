-- uses: labelled_events, airport_dimension
SELECT *, n_events / sum(n_events) OVER (PARTITION BY origin_country) AS origin_share,
       (row_number() OVER (PARTITION BY origin_country
            ORDER BY n_booked DESC, n_events DESC, destination_country))::INT AS destination_rank
FROM (
    SELECT coalesce(o.countries, 'UNKNOWN') AS origin_country,
           coalesce(d.countries, 'UNKNOWN') AS destination_country, count(*) AS n_events,
           sum(booked)::BIGINT AS n_booked, count(DISTINCT user_id) AS n_users,
           avg(booked) AS booking_rate
    FROM labelled_events
    LEFT JOIN airport_dimension AS o ON o.iata_code = origin
    LEFT JOIN airport_dimension AS d ON d.iata_code = destination
    GROUP BY ALL
)
