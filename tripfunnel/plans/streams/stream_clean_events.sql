-- uses: clean_events
SELECT * EXCLUDE (seq) FROM clean_events
