-- uses: prepared_events, trip_features, user_sequence_features, session_features
SELECT seq, ts, event_type, user_id, date_from, date_to,
       coalesce(COLUMNS(* EXCLUDE (seq, ts, event_type, user_id, date_from, date_to)), -1)
FROM (
    SELECT *
    FROM prepared_events
    JOIN trip_features USING (seq)
    JOIN user_sequence_features USING (seq, user_id)
    JOIN session_features USING (seq, user_id, n_bookings)
)
