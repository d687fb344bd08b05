WITH doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
), item_words AS (
    SELECT item_id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS item_place
    FROM (
        SELECT regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, min(item_id) AS item_id
        FROM benchmark GROUP BY words
    )
    WHERE size >= 6
), equal_words AS (
    SELECT doc_id, item_id, size, place, item_place, place - item_place AS shift,
           count(*) OVER (
               PARTITION BY doc_id, item_id, place - item_place ORDER BY item_place
               RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS in_window
    FROM doc_words JOIN item_words USING (word)
), matched_words AS (
    SELECT * FROM equal_words
    QUALIFY least(10, size) <= max(in_window) OVER (
        PARTITION BY doc_id, item_id, shift ORDER BY item_place
        RANGE BETWEEN 12 PRECEDING AND CURRENT ROW
    )
)
SELECT doc_id, count(place) > 0 AS contaminated, min(item_id) AS item_id,
       count(DISTINCT place) AS matched_words
FROM documents LEFT JOIN matched_words USING (doc_id)
GROUP BY doc_id
