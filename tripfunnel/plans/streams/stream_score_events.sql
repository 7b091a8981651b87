-- uses: ordered_events=events_by_arrival, score_events
SELECT seq, user_id, n_bookings, attempt_n, dt_ts, p_book
FROM feature_generation_job
JOIN score_events USING (seq, user_id)
