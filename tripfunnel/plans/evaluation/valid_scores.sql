-- Each usable score once, with its period.
SELECT DISTINCT score_id, seq, model_name, ts, booked, score,
       CASE WHEN ts < TIMESTAMP '2017-04-29' THEN 'train'
            WHEN ts <= TIMESTAMP '2017-05-01' THEN 'val' ELSE 'test' END AS split
FROM score_log
WHERE booked IN (0, 1) AND score BETWEEN 0 AND 1
