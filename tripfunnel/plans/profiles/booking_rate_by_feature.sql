-- uses: binned_values
SELECT feature, bin, min(value) AS low_value, max(value) AS high_value, count(*) AS n_rows,
       sum(event_type)::BIGINT AS n_booked, avg(event_type) AS booking_rate
FROM binned_values
WHERE split = 'train'
GROUP BY ALL
