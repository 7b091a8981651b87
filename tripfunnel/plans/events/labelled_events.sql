-- Searches and bookings, with their period and route.
-- uses: clean_events
SELECT *, (event_type = 'book')::INT AS booked,
       CASE WHEN ts < TIMESTAMP '2017-04-29' THEN 'train'
            WHEN ts <= TIMESTAMP '2017-05-01' THEN 'val' ELSE 'test' END AS split,
       CASE WHEN origin <= destination THEN [origin, destination]
            WHEN origin > destination THEN [destination, origin] END AS route
FROM clean_events
WHERE event_type IN ('search', 'book')
