-- uses: labelled_events, trip_features
SELECT route[1] AS code_a, route[2] AS code_b, sum(1 - booked)::BIGINT AS n_searches,
       sum(booked)::BIGINT AS n_booked, count(DISTINCT user_id) AS n_users,
       avg(booked) AS booking_rate, max(distance) AS distance,
       median(time_to_trip) AS median_time_to_trip
FROM labelled_events
JOIN trip_features USING (seq)
WHERE route IS NOT NULL
GROUP BY ALL
