-- uses: valid_scores=stored_model_scores
-- uses: roc_auc, average_precision, brier_score, confusion_matrix
SELECT split, roc_auc.n_rows, roc_auc.n_booked, auc, ap.average_precision, mean_score, brier,
       tn, fp, fn, tp
FROM roc_auc
JOIN average_precision AS ap USING (split)
JOIN brier_score USING (split)
JOIN confusion_matrix USING (split)
