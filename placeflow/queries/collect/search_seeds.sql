SELECT row_number() OVER (ORDER BY district_id, word_no) AS call_no, district_id, word_no,
    district || ' ' || word AS query, 1 AS page, 6 AS page_size
FROM districts, search_words
