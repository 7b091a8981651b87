-- uses: margins_by_round
SELECT seq, user_id, coalesce(total, 0) AS margin,
       1 - 1 / (1 + exp(-margin)) AS p_search, 1 / (1 + exp(-margin)) AS p_book
FROM feature_generation_job
LEFT JOIN (SELECT seq, arg_max(margin, round_no) AS total FROM margins_by_round GROUP BY seq)
    USING (seq)
