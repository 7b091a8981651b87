-- uses: timeline
SELECT search.seq, user_id, booking.seq AS booking_seq,
       date_diff('second', search.ts, booking.ts) AS seconds_to_booking,
       if(booking.seq IS NULL, NULL, coalesce(search.route = booking.route, false)) AS same_route,
       if(date_diff('second', search.ts, (SELECT max(ts) FROM timeline)) < 86400, NULL,
          coalesce(seconds_to_booking <= 86400, false)::INT) AS converted
FROM (SELECT * FROM timeline WHERE event_type = 'search') AS search
LEFT JOIN (SELECT * FROM timeline WHERE event_type = 'book') AS booking USING (user_id, n_bookings)
