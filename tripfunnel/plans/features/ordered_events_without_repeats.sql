-- The events that both filters keep, numbered per user by event time.
-- uses: repeat_users, drop_repeat_bookings
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS event_no
FROM (SELECT * FROM repeat_users INTERSECT SELECT * FROM drop_repeat_bookings)
