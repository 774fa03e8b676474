SELECT id, place_name AS name, split(address_name, ' ')[1] AS region, split(address_name, ' ')[2] AS city,
    regexp_replace(split(category_name, '>')[-1], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
    x, y, waiting, rating, phone, img_url AS image_url, address_name AS address,
    rec_quality, rec_balanced, rec_convenience, cluster
FROM {labelled_crawls} JOIN {newest_scores} USING (id)
WHERE is_current
