-- uses: clean_events, airport_dimension
WITH codes AS (
    SELECT origin AS iata_code FROM clean_events UNION SELECT destination FROM clean_events
), terms AS (
    SELECT 'airport' AS vocabulary, iata_code AS term FROM codes
    UNION
    SELECT 'country', countries FROM codes JOIN airport_dimension USING (iata_code)
)
SELECT *, (row_number() OVER (PARTITION BY vocabulary ORDER BY term) - 1)::INT AS term_id
FROM terms
WHERE term IS NOT NULL
