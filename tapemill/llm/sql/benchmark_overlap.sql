WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, doc_id, item_id,
        regexp_extract_all(${ascii_lower_text}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n
    FROM texts),
placed AS (SELECT * EXCLUDE words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
ahead AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM placed),
phrases AS (SELECT item_id, phrase FROM ahead WHERE doc_id IS NULL AND place <= greatest(n - 12, 1)),
widths AS (SELECT DISTINCT len(phrase) AS width FROM phrases),
occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM (SELECT doc_id, place, phrase[1:width] AS phrase FROM ahead, widths) JOIN phrases USING (phrase))
SELECT doc_id, n AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT o.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT o.item_id, ',' ORDER BY o.item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n AS contaminated
FROM worded LEFT JOIN occurrences o USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n
