-- The raw rows with their `profile`, which is null unless it is a JSON list of 24 numbers.
SELECT * EXCLUDE (items),
    CASE
        WHEN len(items) = 24 AND list_bool_and([json_type(item) IN ('DOUBLE', 'BIGINT', 'UBIGINT') FOR item IN items])
        THEN [TRY_CAST(item::VARCHAR AS DOUBLE) FOR item IN items]
    END AS profile
FROM (SELECT *, json_extract(CASE WHEN json_valid(hourly_visit) THEN hourly_visit END, '$[*]') AS items FROM place_raw)
