-- uses: binned_values
WITH shares AS (
    SELECT feature, split, bin, n_rows, (coalesce(n_in_bin, 0) + 0.5e0) / (n_rows + 5) AS share
    FROM (SELECT feature, split, count(*) AS n_rows, unnest(range(10)) AS bin
          FROM binned_values GROUP BY feature, split)
    LEFT JOIN (SELECT feature, split, bin, count(*) AS n_in_bin FROM binned_values GROUP BY ALL)
        USING (feature, split, bin)
)
SELECT feature, later.split, later.n_rows,
       sum((later.share - train.share) * ln(later.share / train.share)) AS psi
FROM shares AS later
JOIN shares AS train USING (feature, bin)
WHERE train.split = 'train' AND later.split <> 'train'
GROUP BY ALL
