-- uses: valid_scores
SELECT model_name, split, bin::INT AS bin, count(score) AS n_rows
FROM (SELECT model_name, split, unnest(range(10)) AS bin
      FROM (SELECT DISTINCT model_name, split FROM valid_scores))
LEFT JOIN (SELECT *, len([i FOR i IN range(1, 10) IF i * 0.1e0 <= score]) AS bin FROM valid_scores)
    USING (model_name, split, bin)
GROUP BY ALL
