-- One row per place, crawl and model column.
SELECT id, update_time, is_current, column_name, column_no,
    (
        CASE column_name
            WHEN 'base_population' THEN base_population
            WHEN 'quality_score' THEN quality_score
            WHEN 'breakfast' THEN breakfast
            WHEN 'lunch' THEN lunch
            WHEN 'dinner' THEN dinner
            WHEN 'late_night' THEN late_night
            WHEN 'over_night' THEN over_night
            WHEN 'category_' || category THEN 1
            ELSE 0
        END - center
    ) / if(spread = 0, 1, spread) AS item
FROM {measured_crawls}, model_columns
WHERE column_name <> 'id'
