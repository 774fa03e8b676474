WITH planned AS (
    SELECT DISTINCT crawl_date, district || ' ' || word AS query
    FROM (SELECT DISTINCT crawl_date FROM search_pages), districts, search_words
)
SELECT crawl_date, query,
    coalesce(max(requests), 0) AS requests,
    count(*) FILTER (kept) AS kept_pages,
    coalesce(sum(len(documents)) FILTER (kept), 0)::BIGINT AS hits,
    CASE
        WHEN count(request_id) = 0 THEN 'missing'
        WHEN arg_max(is_end, page) FILTER (kept) OR bool_or(stopped AND len(documents) = 0) THEN 'complete'
        ELSE 'broken'
    END AS status
FROM planned LEFT JOIN {judged_pages} USING (crawl_date, query)
GROUP BY crawl_date, query
