-- uses: continuous_values
WITH names AS (
    SELECT unnest([
        'date_from_month', 'date_from_weekday', 'date_to_month', 'date_to_weekday', 'ts_weekday',
        'num_adults', 'num_children', 'n_bookings', 'n_od_pairs', 'ts_hour', 'distance',
        'date_range', 'time_to_trip', 'attempt_n', 'dt_ts', 'd_origin_dist', 'd_destination_dist',
        'event_type']) AS feature
), cells AS (
    SELECT seq, feature, value FROM continuous_values WHERE split = 'train'
    UNION ALL
    SELECT seq, 'event_type', event_type FROM training_matrix WHERE split = 'train'
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a
    JOIN cells AS b ON a.seq = b.seq AND a.feature < b.feature
    GROUP BY ALL
)
SELECT a.feature AS feature_a, b.feature AS feature_b, correlation
FROM names AS a
JOIN names AS b ON a.feature < b.feature
LEFT JOIN measured ON measured.feature_a = a.feature AND measured.feature_b = b.feature
