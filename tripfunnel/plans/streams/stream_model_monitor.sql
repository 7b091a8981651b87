-- uses: valid_scores
SELECT logged.model_name, logged.ts::DATE AS event_day, count(score) AS n_valid,
       count(*) - count(score) AS n_invalid, count(*) FILTER (booked = 1) AS n_booked,
       count(*) FILTER (score > 0.6e0 AND booked = 1) AS tp,
       count(*) FILTER (score > 0.6e0 AND booked = 0) AS fp,
       avg(score) AS mean_score, avg((score - booked) ^ 2) AS brier
FROM (SELECT DISTINCT score_id, model_name, ts FROM score_log) AS logged
LEFT JOIN valid_scores USING (score_id)
GROUP BY ALL
