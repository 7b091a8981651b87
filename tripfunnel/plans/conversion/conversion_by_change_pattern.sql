-- uses: labelled_events, user_sequence_features
SELECT d_origin, d_destination, d_od_pair, d_num_adults, d_num_children, count(*) AS n_events,
       sum(booked)::BIGINT AS n_booked, avg(booked) AS booking_rate, median(dt_ts) AS median_dt_ts
FROM labelled_events
JOIN user_sequence_features USING (seq)
WHERE dt_ts IS NOT NULL
GROUP BY ALL
