WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS size,
           unnest([words[n:n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM split WHERE NOT is_document AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM split, (SELECT DISTINCT size FROM windows) WHERE is_document
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word_no
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT hit.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hit.item_id, ',' ORDER BY hit.item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit_words hit USING (doc_id)
WHERE is_document
GROUP BY doc_id
