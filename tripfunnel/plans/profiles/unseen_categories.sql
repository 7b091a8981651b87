-- uses: labelled_events
WITH seen AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY feature, value) AS in_train
    FROM (SELECT split, unnest(['origin', 'destination', 'od_pair']) AS feature,
                 unnest([[origin], [destination], route]) AS value
          FROM labelled_events)
    WHERE value[1] IS NOT NULL
)
SELECT feature, split, count(DISTINCT value) AS n_values, count(value) AS n_rows,
       count(DISTINCT value) FILTER (NOT in_train) AS n_unseen_values,
       count(value) FILTER (NOT in_train) AS n_unseen_rows
FROM (SELECT feature, unnest(['val', 'test']) AS split
      FROM unnest(['origin', 'destination', 'od_pair']) AS features(feature))
LEFT JOIN seen USING (feature, split)
GROUP BY ALL
