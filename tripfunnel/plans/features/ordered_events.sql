-- Clean events, numbered per user by event time.
-- uses: clean_events
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS event_no
FROM clean_events
