-- One row per place and crawl with everything derived from it; `is_current` marks the place's latest.
SELECT *,
    update_time = max(update_time) OVER (PARTITION BY id) AS is_current,
    regexp_replace(split(category_name, '>')[2], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS category,
    CASE WHEN review_count >= 0 AND blog_count >= 0 THEN ln(1e0 + review_count) + 0.7 * ln(1e0 + blog_count) END
        AS base_population,
    base_population * rating::DOUBLE AS quality_score,
    list_sum(levels[7:11])::INTEGER AS breakfast,
    list_sum(levels[12:16])::INTEGER AS lunch,
    list_sum(levels[18:22])::INTEGER AS dinner,
    list_sum(levels[22:24] || levels[1:2])::INTEGER AS late_night,
    list_sum(levels[3:6])::INTEGER AS over_night
FROM (
    SELECT *,
        coalesce(list_bool_and([trunc(item) BETWEEN -32768 AND 32767 FOR item IN profile]), false) AS hours_valid,
        [trunc(item)::SMALLINT FOR item IN if(hours_valid, profile, repeat([0e0], 24))] AS levels
    FROM {parsed_profiles}
    QUALIFY row_number() OVER (PARTITION BY id, update_time ORDER BY record_id) = 1
)
