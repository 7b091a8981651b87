-- uses: valid_scores
WITH validation AS (
    SELECT * FROM valid_scores WHERE split = 'val'
), chosen AS (
    SELECT model_name, threshold,
           2 * count(*) FILTER (score > threshold AND booked = 1)
           / (count(*) FILTER (score > threshold) + sum(booked)) AS val_f1
    FROM (SELECT DISTINCT model_name, unnest([0, score]) AS threshold FROM validation)
    JOIN validation USING (model_name)
    GROUP BY model_name, threshold
    HAVING sum(booked) > 0
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY val_f1 DESC, threshold DESC) = 1
)
SELECT model_name, threshold, val_f1,
       count(*) FILTER (score <= threshold AND booked = 0) AS tn,
       count(*) FILTER (score > threshold AND booked = 0) AS fp,
       count(*) FILTER (score <= threshold AND booked = 1) AS fn,
       count(*) FILTER (score > threshold AND booked = 1) AS tp,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS test_f1
FROM chosen
LEFT JOIN (SELECT * FROM valid_scores WHERE split = 'test') USING (model_name)
GROUP BY model_name, threshold, val_f1
