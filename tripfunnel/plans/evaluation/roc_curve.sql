-- uses: valid_scores
WITH points AS (
    SELECT DISTINCT model_name, split, dense_rank() OVER w AS point_no, score AS threshold,
           (sum(1 - booked) OVER w)::BIGINT AS fp, (sum(booked) OVER w)::BIGINT AS tp
    FROM valid_scores
    WINDOW w AS (PARTITION BY model_name, split ORDER BY score DESC)
    UNION
    SELECT model_name, split, 0, NULL, 0, 0 FROM valid_scores
)
SELECT *, fp / nullif(max(fp) OVER whole, 0) AS fpr, tp / nullif(max(tp) OVER whole, 0) AS tpr
FROM points
WINDOW whole AS (PARTITION BY model_name, split)
