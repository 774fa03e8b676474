-- `documents` is null unless the body is valid JSON with such a list.
SELECT * EXCLUDE (body, response),
    CASE WHEN json_type(response, '$.documents') = 'ARRAY' THEN json_extract(response, '$.documents[*]') END
        AS documents,
    coalesce(json_extract(response, '$.meta.is_end')::VARCHAR = 'true', false) AS is_end
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS response FROM search_pages)
