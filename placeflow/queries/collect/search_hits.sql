SELECT request_id, hit_no::INTEGER AS hit_no, crawl_date, query, page,
    CASE WHEN regexp_full_match(document ->> 'id', '[0-9]{1,18}') THEN (document ->> 'id')::BIGINT END AS id,
    document ->> 'place_name' AS place_name,
    document ->> 'category_name' AS category_name,
    document ->> 'category_group_code' AS category_group_code,
    document ->> 'address_name' AS address_name,
    document ->> 'phone' AS phone,
    document ->> 'x' AS x,
    document ->> 'y' AS y
FROM (
    SELECT *, unnest(documents) AS document, generate_subscripts(documents, 1) AS hit_no FROM {judged_pages} WHERE kept
)
