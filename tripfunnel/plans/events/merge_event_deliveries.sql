-- uses: raw_rows=logged_then_delivered_rows, clean_events
SELECT source_kind, source_id, line_no, clean_events.* EXCLUDE (seq)
FROM clean_events
JOIN raw_rows USING (seq)
