-- uses: valid_scores, clean_events, airport_dimension
SELECT model_name, origin_country, count(*) AS n_rows, sum(booked)::BIGINT AS n_booked,
       avg(score) AS mean_score, avg((score - booked) ^ 2) AS brier,
       (avg(mid_rank) FILTER (booked = 1) - (sum(booked) + 1) / 2)
           / nullif(sum(1 - booked), 0) AS auc
FROM (
    SELECT model_name, coalesce(countries, 'UNKNOWN') AS origin_country, score, booked,
           (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM valid_scores
    LEFT JOIN clean_events USING (seq)
    LEFT JOIN airport_dimension ON iata_code = origin
    WINDOW w AS (PARTITION BY model_name, origin_country ORDER BY score)
)
GROUP BY ALL
