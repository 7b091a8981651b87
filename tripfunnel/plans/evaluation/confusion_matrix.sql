-- uses: valid_scores
SELECT model_name, split,
       count(*) FILTER (score <= 0.6e0 AND booked = 0) AS tn,
       count(*) FILTER (score > 0.6e0 AND booked = 0) AS fp,
       count(*) FILTER (score <= 0.6e0 AND booked = 1) AS fn,
       count(*) FILTER (score > 0.6e0 AND booked = 1) AS tp,
       tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM valid_scores
GROUP BY model_name, split
