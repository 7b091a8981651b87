-- uses: valid_scores
SELECT model_name, split, count(*) AS n_rows, sum(booked)::BIGINT AS n_booked,
       avg(loss) AS log_loss, sum(weight * loss) / sum(weight) AS weighted_log_loss
FROM (
    SELECT *, -ln(greatest(CASE booked WHEN 1 THEN score ELSE 1 - score END, 1e-15)) AS loss,
           CASE booked WHEN 1 THEN 1 / avg(booked) OVER (PARTITION BY model_name, split)
                ELSE 1 END AS weight
    FROM valid_scores
)
GROUP BY ALL
