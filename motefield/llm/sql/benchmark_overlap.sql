-- For each document, the words inside an occurrence of a benchmark window, and the items those windows belong to.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, words[i:i + 12] AS run
    FROM worded, range(1, greatest(len(words) - 12, 1) + 1) AS starts(i)
    WHERE is_item AND len(words) > 0
), doc_words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM doc_words
), runs AS (
    SELECT doc_id, place, words[:n] AS run FROM ahead, (SELECT DISTINCT len(run) AS n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + len(run))) AS hit FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
