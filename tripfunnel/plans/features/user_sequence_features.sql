-- uses: timeline, airport_distances
SELECT e.seq, e.user_id, e.n_bookings,
       coalesce(e.origin <> p.origin, false)::INT AS d_origin,
       coalesce(e.destination <> p.destination, false)::INT AS d_destination,
       coalesce(e.route <> p.route, false)::INT AS d_od_pair,
       coalesce(e.num_adults <> p.num_adults, false)::INT AS d_num_adults,
       coalesce(e.num_children <> p.num_children, false)::INT AS d_num_children,
       epoch(e.ts) - epoch(p.ts) AS dt_ts, o.km AS d_origin_dist, d.km AS d_destination_dist
FROM timeline AS e
LEFT JOIN timeline AS p ON p.user_id = e.user_id AND p.event_no = e.event_no - 1
LEFT JOIN airport_distances AS o ON o.from_code = p.origin AND o.to_code = e.origin
LEFT JOIN airport_distances AS d ON d.from_code = p.destination AND d.to_code = e.destination
