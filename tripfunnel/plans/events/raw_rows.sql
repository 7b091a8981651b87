-- The log with empty text as null.
SELECT seq, received_at, nullif(ts, '') AS ts, nullif(event_type, '') AS event_type, user_id,
       nullif(date_from, '') AS date_from, nullif(date_to, '') AS date_to,
       nullif(origin, '') AS origin, nullif(destination, '') AS destination,
       num_adults, num_children
FROM travel_log
