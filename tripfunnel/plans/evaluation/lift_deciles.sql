-- uses: valid_scores
WITH deciles AS (
    SELECT model_name, split, decile::INT AS decile, count(*) AS n_rows,
           sum(booked)::BIGINT AS n_booked, min(score) AS min_score
    FROM (SELECT *, 1 + 10 * (row_number() OVER (g ORDER BY score DESC, score_id) - 1)
                    // count(*) OVER g AS decile
          FROM valid_scores
          WINDOW g AS (PARTITION BY model_name, split))
    GROUP BY ALL
)
SELECT *, n_booked / n_rows / nullif(sum(n_booked) OVER w / sum(n_rows) OVER w, 0) AS lift,
       sum(n_booked) OVER (w ORDER BY decile) / nullif(sum(n_booked) OVER w, 0) AS captured_share
FROM deciles
WINDOW w AS (PARTITION BY model_name, split)
