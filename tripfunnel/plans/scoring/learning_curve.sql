-- The AUC follows from the mean rank of the bookings (Mann and Whitney).
-- uses: training_matrix, margins_by_round
WITH ranked AS (
    SELECT split, round_no, event_type AS booked, weight, 1 / (1 + exp(-margin)) AS p,
           (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM training_matrix
    JOIN margins_by_round USING (seq)
    WHERE split <> 'test'
    WINDOW w AS (PARTITION BY split, round_no ORDER BY margin)
)
SELECT split, round_no,
       sum(-weight * ln(greatest(CASE booked WHEN 1 THEN p ELSE 1 - p END, 1e-15))) / sum(weight)
           AS log_loss,
       (avg(mid_rank) FILTER (booked = 1) - (sum(booked) + 1) / 2)
           / nullif(sum(1 - booked), 0) AS auc
FROM ranked
GROUP BY ALL
