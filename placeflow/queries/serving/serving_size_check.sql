SELECT id, column_name, strlen(text)::INTEGER AS byte_count, length(text)::INTEGER AS char_count,
    CASE column_name WHEN 'address' THEN 300 WHEN 'image_url' THEN 500 ELSE 50 END AS size_limit
FROM {map_search} UNPIVOT (text FOR column_name IN (name, region, city, category, phone, address, image_url))
WHERE byte_count > size_limit
