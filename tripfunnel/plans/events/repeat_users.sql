-- uses: clean_events
SELECT *
FROM clean_events
QUALIFY count(event_type) OVER (PARTITION BY user_id) >= 2
