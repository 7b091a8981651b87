-- Each whole value with its decile among the train rows.
-- uses: continuous_values
SELECT *, least(9, 10 * (n_up_to - n_equal) // n_train)::INT AS bin
FROM (
    SELECT *, sum(is_train) OVER (PARTITION BY feature ORDER BY value) AS n_up_to,
           sum(is_train) OVER (PARTITION BY feature, value) AS n_equal,
           sum(is_train) OVER (PARTITION BY feature) AS n_train
    FROM (SELECT split, event_type, feature, floor(value)::BIGINT AS value,
                 (split = 'train')::INT AS is_train
          FROM continuous_values)
)
WHERE n_train > 0
