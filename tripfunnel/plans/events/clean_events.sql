-- uses: classified_rows
SELECT seq, try_cast(ts AS TIMESTAMP) AS ts, event_type, user_id,
       try_cast(coalesce(date_from, ts) AS TIMESTAMP) AS date_from,
       try_cast(date_to AS TIMESTAMP) AS date_to, origin, destination, num_adults, num_children
FROM classified_rows
WHERE fate = 'clean'
