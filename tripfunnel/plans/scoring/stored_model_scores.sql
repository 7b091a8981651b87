-- The stored model's scores of the labelled events, in the shape of logged scores.
-- uses: training_matrix, score_events
SELECT 'stored' AS model_name, split, event_type AS booked, p_book AS score
FROM training_matrix
JOIN score_events USING (seq)
