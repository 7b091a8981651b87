-- uses: training_matrix
WITH codes AS (
    SELECT seq, split, m.event_type, if(split = 'train', (user_id % 5 + 5) % 5, NULL)::INT AS fold,
           unnest(['origin', 'destination', 'od_pair']) AS feature,
           unnest([m.origin, m.destination, m.od_pair]) AS code
    FROM training_matrix AS m
    JOIN feature_generation_job USING (seq)
), evidence AS (
    SELECT feature, code, fold, sum(event_type) AS b, count(*) AS n
    FROM codes WHERE split = 'train' GROUP BY ALL
), rates AS (
    SELECT seq, split, codes.fold, codes.feature,
           (coalesce(sum(b), 0) + 10 * (SELECT coalesce(sum(b) / sum(n), 0) FROM evidence))
               / (coalesce(sum(n), 0) + 10) AS rate
    FROM codes
    LEFT JOIN evidence ON evidence.feature = codes.feature AND evidence.code = codes.code
                      AND evidence.fold != coalesce(codes.fold, -1)
    GROUP BY seq, split, codes.fold, codes.feature
)
SELECT seq, split, fold, max(rate) FILTER (feature = 'origin') AS origin_rate,
       max(rate) FILTER (feature = 'destination') AS destination_rate,
       max(rate) FILTER (feature = 'od_pair') AS od_pair_rate
FROM rates
GROUP BY seq, split, fold
