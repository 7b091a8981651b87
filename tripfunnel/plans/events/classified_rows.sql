-- Each raw row with the first class that fits it.
-- uses: raw_rows
SELECT *,
       CASE
           WHEN seq > min(seq) OVER (PARTITION BY ts, event_type, user_id, date_from, date_to,
                                     origin, destination, num_adults, num_children) THEN 'repeated'
           WHEN user_id IS NULL THEN 'no_user'
           WHEN ts IS NULL OR ts < '0001' OR ts IS DISTINCT FROM
                strftime(try_strptime(ts, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') THEN 'bad_ts'
           WHEN date_from < '0001' OR date_from IS DISTINCT FROM
                strftime(try_strptime(date_from, '%Y-%m-%d'), '%Y-%m-%d') THEN 'bad_date'
           WHEN date_to < '0001' OR date_to IS DISTINCT FROM
                strftime(try_strptime(date_to, '%Y-%m-%d'), '%Y-%m-%d') THEN 'bad_date'
           ELSE 'clean'
       END AS fate
FROM raw_rows
