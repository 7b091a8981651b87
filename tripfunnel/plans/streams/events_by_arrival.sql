-- Clean events, numbered per user by arrival.
-- uses: clean_events
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS event_no
FROM clean_events
