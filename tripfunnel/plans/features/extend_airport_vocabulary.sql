-- uses: classified_rows
WITH terms AS (
    SELECT term, min(received_at)::DATE AS first_day
    FROM (SELECT unnest([origin, destination]) AS term, received_at
          FROM classified_rows WHERE fate = 'clean')
    WHERE term IS NOT NULL
    GROUP BY term
)
SELECT term,
       (row_number() OVER (ORDER BY greatest(first_day, DATE '2017-04-28'), term) - 1)::INT
           AS term_id,
       first_day
FROM terms
