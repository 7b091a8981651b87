-- uses: valid_scores
SELECT *, coalesce(
           booking_rate < lag(booking_rate) OVER (PARTITION BY model_name, split ORDER BY bin),
           false) AS falls
FROM (
    SELECT model_name, split, floor(score * 10 / (1 + 1e-8))::INT AS bin, count(*) AS n_rows,
           avg(score) AS mean_score, sum(booked) / count(*) AS booking_rate
    FROM valid_scores
    GROUP BY ALL
)
