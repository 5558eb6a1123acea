WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT 'document', doc_id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
        AS all_texts(kind, id, text)
), placed AS (
    SELECT kind, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT kind, id, n, place,
        list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM placed
), widths AS (
    SELECT DISTINCT least(n, 5) AS width FROM placed WHERE kind = 'item'
), shingles AS (
    SELECT DISTINCT kind, id, array_to_string(ahead[1:width], ' ') AS shingle
    FROM windows, widths
    WHERE place + width - 1 <= n AND (kind = 'document' OR width = least(n, 5))
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE kind = 'item'
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / max(size) AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE kind = 'document'
    GROUP BY id, item_id
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id, max(containment) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
