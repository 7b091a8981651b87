-- uses: feature_generation_job
WITH rounded AS (
    SELECT * EXCLUDE (seq) REPLACE (
        round(lat_origin, 4) AS lat_origin, round(lon_origin, 4) AS lon_origin,
        round(lat_destination, 4) AS lat_destination, round(lon_destination, 4) AS lon_destination,
        round(d_origin_dist, 4) AS d_origin_dist,
        round(d_destination_dist, 4) AS d_destination_dist)
    FROM feature_generation_job
), profiles AS (
    SELECT {'data_type': typeof(min(COLUMNS(*))),
            'n_unique': count(DISTINCT COLUMNS(*)) + (count(COLUMNS(*)) < count(*))::INT}
    FROM rounded
)
SELECT column_name,
       CASE WHEN regexp_full_match(column_name,
                'ts|ts_month|event_type|user_id|date_from|date_to|(lat|lon|countries)_.*') THEN -1
            WHEN regexp_full_match(column_name, '(d_)?(origin|destination|od_pair)|d_num_.*') THEN 1
            ELSE 0 END AS categorical,
       CASE profile.data_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(profile.data_type) END AS data_type,
       profile.n_unique
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
