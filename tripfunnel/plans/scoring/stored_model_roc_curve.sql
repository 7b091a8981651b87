-- Margins are rounded only because a window may add up equal leaves in different orders.
-- uses: training_matrix, score_events
WITH points AS (
    SELECT split, row_number() OVER w AS point_no, max(p_book) AS threshold,
           (sum(sum(1 - event_type)) OVER w)::BIGINT AS fp, (sum(sum(event_type)) OVER w)::BIGINT AS tp
    FROM (SELECT *, round(margin, 12) AS rounded FROM training_matrix JOIN score_events USING (seq))
    GROUP BY split, rounded
    WINDOW w AS (PARTITION BY split ORDER BY rounded DESC)
    UNION
    SELECT split, 0, NULL, 0, 0 FROM training_matrix
)
SELECT *, fp / nullif(max(fp) OVER whole, 0) AS fpr, tp / nullif(max(tp) OVER whole, 0) AS tpr
FROM points
WINDOW whole AS (PARTITION BY split)
