-- uses: timeline
SELECT user_id, n_bookings, min(ts) AS started_at, max(ts) AS ended_at,
       arg_max(seq, event_no) AS last_seq, count(*) AS n_attempts,
       count(DISTINCT route) AS n_routes, count(*) FILTER (event_type = 'book') > 0 AS booked
FROM timeline
GROUP BY ALL
