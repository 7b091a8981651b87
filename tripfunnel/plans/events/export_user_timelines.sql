-- uses: clean_events
SELECT row_number() OVER (ORDER BY user_id, ts, seq) AS row_no,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS event_no, *
FROM clean_events
