WITH totals AS (
    SELECT feature, count(gain) AS n_splits, coalesce(sum(gain), 0) AS total_gain
    FROM unnest([
        'date_from_month', 'date_from_weekday', 'date_to_month', 'date_to_weekday', 'ts_weekday',
        'num_adults', 'num_children', 'n_bookings', 'n_od_pairs', 'ts_hour', 'distance',
        'date_range', 'time_to_trip', 'attempt_n', 'dt_ts', 'd_origin_dist', 'd_destination_dist',
        'origin', 'destination', 'od_pair',
        'd_origin', 'd_destination', 'd_od_pair', 'd_num_adults', 'd_num_children'
    ]) AS inputs(feature)
    LEFT JOIN (SELECT unnest(nodes, max_depth := 2) FROM model_trees) USING (feature)
    GROUP BY feature
)
SELECT *, total_gain / nullif(sum(total_gain) OVER (), 0) AS gain_share,
       (row_number() OVER (ORDER BY total_gain DESC, feature))::INT AS gain_rank
FROM totals
