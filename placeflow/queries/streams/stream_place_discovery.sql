WITH sightings AS (
    SELECT (document ->> 'id')::BIGINT AS id, *
    FROM (SELECT request_id, query, fetched_at, unnest(documents) AS document FROM {parsed_responses})
    WHERE (document ->> 'category_group_code') = 'FD6' AND regexp_full_match(document ->> 'id', '[0-9]{1,18}')
)
SELECT id, count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    first(query ORDER BY fetched_at, request_id) AS first_query,
    id NOT IN (SELECT restaurant_id FROM app_places) AS is_new
FROM sightings
GROUP BY id
