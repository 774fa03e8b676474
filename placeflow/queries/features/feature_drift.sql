SELECT update_time, column_name, count(item) AS known_values, count(*) - count(item) AS null_values,
    avg(item) AS scaled_mean, sqrt(avg(item * item)) AS scaled_rms
FROM {scaled_items}
GROUP BY update_time, column_name
