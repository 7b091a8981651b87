-- uses: clean_events
SELECT user_id, count(event_type) AS n_events
FROM clean_events
GROUP BY user_id
