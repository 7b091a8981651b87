-- uses: valid_scores
WITH latest AS (
    SELECT *, (score > 0.6e0) = (booked = 1) AS is_right
    FROM valid_scores
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, seq)
), shared AS (
    SELECT a, b,
           (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM latest AS a
    JOIN latest AS b ON a.seq = b.seq AND a.model_name < b.model_name
    WINDOW by_a AS (PARTITION BY a.model_name, b.model_name ORDER BY a.score),
           by_b AS (PARTITION BY a.model_name, b.model_name ORDER BY b.score)
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       avg((a.score - a.booked) ^ 2) AS brier_a, avg((b.score - b.booked) ^ 2) AS brier_b,
       (avg(rank_a) FILTER (a.booked = 1) - (sum(a.booked) + 1) / 2)
           / nullif(sum(1 - a.booked), 0) AS auc_a,
       (avg(rank_b) FILTER (b.booked = 1) - (sum(b.booked) + 1) / 2)
           / nullif(sum(1 - b.booked), 0) AS auc_b,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right
FROM shared
GROUP BY ALL
