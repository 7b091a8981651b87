-- uses: feature_generation_job
SELECT (row_number() OVER (ORDER BY user_id, ts, seq))::INT AS row_no, *
FROM feature_generation_job
QUALIFY row_no <= 200
