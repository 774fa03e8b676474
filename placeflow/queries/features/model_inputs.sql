SELECT id, coalesce(list(item ORDER BY column_no, column_name) FILTER (column_name IS NOT NULL), []) AS features
FROM (SELECT DISTINCT id FROM place_raw) LEFT JOIN (SELECT * FROM {scaled_items} WHERE is_current) USING (id)
GROUP BY id
