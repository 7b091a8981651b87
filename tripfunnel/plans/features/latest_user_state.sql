-- uses: timeline
WITH last_events AS (
    SELECT *, n_bookings + coalesce(event_type = 'book', false)::INT AS n_booked
    FROM timeline
    QUALIFY event_no = max(event_no) OVER (PARTITION BY user_id)
), sessions AS (
    SELECT user_id, n_bookings AS n_booked, count(*) AS attempts,
           list_sort(list_distinct(list(route[1] || '-' || route[2]))) AS routes
    FROM timeline
    GROUP BY ALL
)
SELECT user_id, seq AS last_seq, ts AS last_ts, origin AS last_origin,
       destination AS last_destination, num_adults AS last_num_adults,
       num_children AS last_num_children, n_booked, coalesce(attempts, 0) AS open_attempts,
       coalesce(routes, []) AS open_routes
FROM last_events
LEFT JOIN sessions USING (user_id, n_booked)
