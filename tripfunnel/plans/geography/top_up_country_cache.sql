-- uses: refresh_country_lookup
WITH both_answers AS (
    SELECT iata_code, cached.countries AS cached, fresh.countries AS fresh,
           CASE WHEN cached.countries IS NULL THEN 'inserted'
                WHEN cached.countries = 'NA' AND fresh.countries IS NOT NULL THEN 'retried'
                ELSE 'kept' END AS outcome
    FROM (SELECT iata_code, coalesce(nullif(countries, ''), 'NA') AS countries
          FROM country_cache) AS cached
    FULL JOIN refresh_country_lookup AS fresh USING (iata_code)
)
SELECT iata_code, CASE WHEN outcome = 'kept' THEN cached ELSE fresh END AS countries, outcome
FROM both_answers
