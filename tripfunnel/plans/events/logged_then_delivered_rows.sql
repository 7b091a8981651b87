-- The log's rows followed by the delivered ones, under one running number.
-- uses: logged_rows=raw_rows, ingest_event_files
SELECT row_number() OVER (ORDER BY source_kind DESC, source_id, line_no) AS seq, *
FROM (
    SELECT 'log' AS source_kind, seq AS source_id, 0 AS line_no, * EXCLUDE (seq, received_at)
    FROM logged_rows
    UNION ALL
    SELECT 'file', * FROM ingest_event_files
)
