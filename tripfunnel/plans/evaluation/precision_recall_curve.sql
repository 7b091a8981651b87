-- uses: roc_curve
SELECT model_name, split, point_no, threshold, tp / (tp + fp) AS precision_score,
       tpr AS recall_score
FROM roc_curve
WHERE point_no > 0
