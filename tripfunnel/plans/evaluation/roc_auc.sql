-- The AUC follows from the mean rank of the bookings (Mann and Whitney).
-- uses: valid_scores
SELECT model_name, split, count(*) AS n_rows, sum(booked)::BIGINT AS n_booked,
       (avg(mid_rank) FILTER (booked = 1) - (sum(booked) + 1) / 2)
           / nullif(sum(1 - booked), 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM valid_scores
    WINDOW w AS (PARTITION BY model_name, split ORDER BY score)
)
GROUP BY ALL
