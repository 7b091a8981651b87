-- uses: labelled_events, session_features
SELECT *, sum(n_booked) OVER (ORDER BY attempt_band) / nullif(sum(n_booked) OVER (), 0)
          AS cumulative_booked_share
FROM (
    SELECT least(attempt_n, 20)::INT AS attempt_band, count(*) AS n_events,
           sum(booked)::BIGINT AS n_booked, avg(booked) AS booking_rate,
           avg(n_od_pairs) AS mean_od_pairs
    FROM labelled_events
    JOIN session_features USING (seq)
    GROUP BY ALL
)
