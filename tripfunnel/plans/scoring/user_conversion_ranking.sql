-- uses: score_events
SELECT user_id, seq, origin, destination, attempt_n, p_book,
       row_number() OVER (ORDER BY margin DESC, user_id) AS user_rank
FROM (SELECT * FROM timeline QUALIFY event_no = max(event_no) OVER (PARTITION BY user_id))
JOIN session_features USING (seq, user_id)
JOIN score_events USING (seq, user_id)
WHERE event_type = 'search'
