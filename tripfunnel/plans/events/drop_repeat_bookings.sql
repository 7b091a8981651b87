-- uses: clean_events
SELECT *
FROM clean_events
WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY NOT coalesce(
    event_type = 'book' AND lag(event_type) OVER w = 'book'
    AND origin = lag(origin) OVER w AND destination = lag(destination) OVER w
    AND num_adults = lag(num_adults) OVER w AND num_children = lag(num_children) OVER w
    AND epoch(date_from) - epoch(lag(date_from) OVER w) BETWEEN 0 AND 86399
    AND epoch(date_to) - epoch(lag(date_to) OVER w) BETWEEN 0 AND 86399, false)
