-- uses: classified_rows
SELECT received_at::DATE AS received_day, count(*) AS n_rows,
       count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'no_user') AS n_no_user,
       count(*) FILTER (fate = 'bad_ts') AS n_bad_ts,
       count(*) FILTER (fate = 'bad_date') AS n_bad_date,
       count(*) FILTER (fate = 'clean') AS n_clean,
       count(*) FILTER (fate = 'clean' AND date_from IS NULL) AS n_departure_filled,
       count(*) FILTER (fate = 'clean'
                        AND coalesce(event_type, '') NOT IN ('search', 'book')) AS n_unlabelled,
       count(*) FILTER (fate = 'clean'
                        AND received_at > try_cast(ts AS TIMESTAMP) + INTERVAL 1 HOUR) AS n_late
FROM classified_rows
GROUP BY ALL
