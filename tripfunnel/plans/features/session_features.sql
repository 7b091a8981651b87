-- uses: timeline
SELECT seq, user_id, n_bookings, row_number() OVER w AS attempt_n,
       count(DISTINCT route) OVER w AS n_od_pairs
FROM timeline
WINDOW w AS (PARTITION BY user_id, n_bookings ORDER BY event_no)
