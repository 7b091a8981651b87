-- uses: valid_scores
SELECT model_name, split, count(*) AS n_rows, avg((score - booked) ^ 2) AS brier,
       avg(score) AS mean_score, avg(booked) AS booking_rate
FROM valid_scores
GROUP BY ALL
