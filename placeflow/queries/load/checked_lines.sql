-- Every data line with its typed fields and, if it is bad, the reason.
WITH split AS (
    SELECT *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+') AS well_quoted,
        [
            nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END, '')
            FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*)?,')
        ] AS f
    FROM day_file_lines
    WHERE line_no <> 1
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
        f[2] AS place_name, f[3] AS category_name, f[4] AS category_group_code, f[5] AS address_name, f[6] AS phone,
        CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[7] AS DECIMAL(15, 12)) END AS x,
        CASE WHEN regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[8] AS DECIMAL(15, 12)) END AS y,
        CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[9] AS DECIMAL(3, 1)) END AS rating,
        CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS review_count,
        CASE WHEN regexp_full_match(f[11], '-?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS blog_count,
        f[12] AS hourly_visit, f[13] AS img_url,
        CASE
            WHEN regexp_full_match(f[14], '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
            THEN try_strptime(replace(f[14], '-', ''), '%Y%m%d')::DATE
        END AS update_time
    FROM split
)
SELECT * EXCLUDE (f, well_quoted),
    CASE
        WHEN NOT well_quoted THEN 'quote'
        WHEN len(f) <> 14 THEN 'fields'
        WHEN id IS NULL THEN 'id'
        WHEN x IS NULL AND f[7] IS NOT NULL THEN 'x'
        WHEN y IS NULL AND f[8] IS NOT NULL THEN 'y'
        WHEN rating IS NULL AND f[9] IS NOT NULL THEN 'rating'
        WHEN review_count IS NULL AND f[10] IS NOT NULL THEN 'review_count'
        WHEN blog_count IS NULL AND f[11] IS NOT NULL THEN 'blog_count'
        WHEN update_time IS NULL AND f[14] IS NOT NULL THEN 'update_time'
    END AS reason
FROM typed
