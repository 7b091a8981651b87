-- uses: feature_generation_job
SELECT seq, split, event_type,
       CASE event_type WHEN 0 THEN 1 ELSE count(*) OVER w / sum(event_type) OVER w END AS weight,
       date_from_month, date_from_weekday, date_to_month, date_to_weekday, ts_weekday, num_adults,
       num_children, n_bookings, n_od_pairs, ts_hour, distance, date_range, time_to_trip,
       attempt_n, dt_ts, d_origin_dist, d_destination_dist,
       origin, destination, od_pair,
       d_origin, d_destination, d_od_pair, d_num_adults, d_num_children
FROM (
    SELECT *, CASE WHEN ts < TIMESTAMP '2017-04-29' THEN 'train'
                   WHEN ts <= TIMESTAMP '2017-05-01' THEN 'val' ELSE 'test' END AS split
    FROM feature_generation_job
    WHERE event_type IS NOT NULL
)
WINDOW w AS (PARTITION BY split)
