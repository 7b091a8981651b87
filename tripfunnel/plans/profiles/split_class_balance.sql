-- uses: labelled_events
SELECT split, count(*) AS n_rows, sum(booked)::BIGINT AS n_booked,
       n_rows / nullif(n_booked, 0) AS positive_weight, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (ts = first_seen) AS n_new_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_seen FROM labelled_events)
GROUP BY split
