-- Ordered events with their route and their user's earlier bookings.
-- uses: ordered_events
SELECT *,
       CASE WHEN origin <= destination THEN [origin, destination]
            WHEN origin > destination THEN [destination, origin] END AS route,
       count(*) FILTER (event_type = 'book') OVER (
           PARTITION BY user_id ORDER BY event_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS n_bookings
FROM ordered_events
