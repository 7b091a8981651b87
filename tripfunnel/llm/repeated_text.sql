-- Lists every window of 50 bytes, written in hex, with the first document that has it.
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), windows AS (
    SELECT doc_id, place, byte, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(range(n_bytes)) AS place,
                 unnest(regexp_extract_all(digits, '..')) AS byte
          FROM texts)
), covered AS (
    SELECT doc_id, place, byte,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_cut
    FROM (SELECT *, strlen(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
          FROM windows)
), totals AS (
    SELECT doc_id, count(*) FILTER (is_cut) AS n_removed,
           count(*) FILTER (is_cut AND NOT follows_cut) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT is_cut) AS kept
    FROM (SELECT *, lag(is_cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_cut
          FROM covered)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts
LEFT JOIN totals USING (doc_id)
