-- Three attempts of at most ten seconds each. A search goes on while its pages list places and are not its last.
WITH RECURSIVE standing AS (
    SELECT * FROM service_answers WHERE attempt BETWEEN 1 AND 3
    QUALIFY answer_id = max(answer_id) OVER (PARTITION BY kind, request, page, attempt)
), successes AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS response
    FROM standing WHERE error IS NULL AND delay_ms <= 10000
    QUALIFY attempt = min(attempt) OVER (PARTITION BY kind, request, page)
), searches AS (
    SELECT DISTINCT 'search' AS kind, district || ' ' || word AS request, 1 AS page FROM districts, search_words
    UNION ALL
    SELECT kind, request, page + 1 FROM searches JOIN successes USING (kind, request, page)
    WHERE json_array_length(response, '$.documents') > 0
        AND json_extract(response, '$.meta.is_end')::VARCHAR IS DISTINCT FROM 'true'
), listed AS (
    SELECT unnest(json_extract(response, '$.documents[*]')) AS document
    FROM searches JOIN successes USING (kind, request, page)
), calls AS (
    SELECT * FROM searches
    UNION
    SELECT 'place', TRY_CAST(document->>'id' AS BIGINT)::VARCHAR, 1 FROM listed
    WHERE (document->>'category_group_code') = 'FD6' AND regexp_full_match(document->>'id', '[0-9]{1,18}')
)
SELECT kind, request, page, DATE '2025-02-17' AS crawl_date, coalesce(successes.attempt, 3) AS attempts,
    CASE WHEN successes.attempt IS NULL THEN coalesce(final.error, 'timed out') END AS fetch_error,
    strlen(successes.body)::INTEGER AS bytes
FROM calls
LEFT JOIN successes USING (kind, request, page)
LEFT JOIN (SELECT * FROM standing WHERE attempt = 3 AND delay_ms <= 10000) final USING (kind, request, page)
