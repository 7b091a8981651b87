WITH files AS (
    SELECT file_id,
           regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM log_files
), lines AS (
    SELECT file_id, generate_subscripts(texts, 1)::BIGINT AS line_no, unnest(texts) AS line
    FROM files
), records AS (
    SELECT file_id, line_no,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){9}')
), named AS (
    SELECT file_id, body.line_no, map(header.fields, body.fields) AS field
    FROM records AS body
    JOIN records AS header USING (file_id)
    WHERE body.line_no > 1 AND header.line_no = 1 AND list_sort(header.fields) = [
        'date_from', 'date_to', 'destination', 'event_type', 'num_adults', 'num_children',
        'origin', 'ts', 'user_id']
)
SELECT file_id, line_no, field['ts'] AS ts, field['event_type'] AS event_type,
       try_cast(regexp_extract(field['user_id'], '^-?[0-9]+$') AS BIGINT) AS user_id,
       field['date_from'] AS date_from, field['date_to'] AS date_to,
       field['origin'] AS origin, field['destination'] AS destination,
       try_cast(regexp_extract(field['num_adults'], '^-?[0-9]+$') AS INT) AS num_adults,
       try_cast(regexp_extract(field['num_children'], '^-?[0-9]+$') AS INT) AS num_children
FROM named
WHERE (user_id IS NULL) = (field['user_id'] IS NULL)
  AND (num_adults IS NULL) = (field['num_adults'] IS NULL)
  AND (num_children IS NULL) = (field['num_children'] IS NULL)
