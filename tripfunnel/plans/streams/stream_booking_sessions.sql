-- uses: ordered_events=events_by_arrival, booking_sessions
SELECT seq, s.user_id, ts AS booked_at, n_bookings, n_attempts, started_at, n_routes
FROM booking_sessions AS s
JOIN clean_events ON seq = last_seq
WHERE booked
