-- The last attempt at each page: whether it is `kept`, or is the empty page that `stopped` its search.
WITH attempts AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_date, query) AS requests
    FROM {parsed_responses}
    QUALIFY request_id = max(request_id) OVER (PARTITION BY crawl_date, query, page)
), limits AS (
    SELECT *,
        coalesce(min(page) FILTER (coalesce(len(documents), 0) = 0) OVER search, 1e10) AS first_empty,
        coalesce(min(page) FILTER (is_end) OVER search, 1e10) AS first_end
    FROM attempts
    WINDOW search AS (PARTITION BY crawl_date, query)
)
SELECT *, page < first_empty AND page <= first_end AS kept, page = first_empty AND page <= first_end AS stopped
FROM limits
