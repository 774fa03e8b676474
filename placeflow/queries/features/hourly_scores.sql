SELECT * EXCLUDE (hour_ratio),
    rec_balanced IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY rec_balanced DESC, local_hour) = 1
        AS is_best
FROM {scored_hours}
