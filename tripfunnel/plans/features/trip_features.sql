-- uses: prepared_events, airport_distances
SELECT seq,
       CASE WHEN p.origin + p.destination IS NOT NULL THEN
           least(p.origin, p.destination)
           * (SELECT greatest(1000, count(*)) FROM shared_vocabularies WHERE vocabulary = 'airport')
           + greatest(p.origin, p.destination) END AS od_pair,
       floor(km)::INT AS distance,
       floor((epoch(e.date_to) - epoch(e.date_from)) / 86400)::INT AS date_range,
       floor((epoch(e.date_from) - epoch(e.ts)) / 86400)::INT AS time_to_trip,
       hour(e.ts)::INT AS ts_hour, month(e.ts)::INT AS ts_month,
       (isodow(e.ts) - 1)::INT AS ts_weekday,
       month(e.date_from)::INT AS date_from_month,
       (isodow(e.date_from) - 1)::INT AS date_from_weekday,
       month(e.date_to)::INT AS date_to_month, (isodow(e.date_to) - 1)::INT AS date_to_weekday
FROM clean_events AS e
JOIN prepared_events AS p USING (seq)
LEFT JOIN airport_distances ON from_code = e.origin AND to_code = e.destination
