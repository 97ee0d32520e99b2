-- Per document, the words that lie in a window of ten words of a benchmark item, by trying every position.
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT * EXCLUDE (word),
        list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM (
        SELECT row_no, id, is_item, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start
        FROM worded)),
windows AS MATERIALIZED (
    SELECT row_no, id, is_item, width, start, list_aggregate(run[:width], 'string_agg', ' ') AS passage
    FROM runs
    JOIN widths ON len(run) >= width AND (NOT is_item OR width = least(size, 10))),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc.row_no, CAST(item.id AS TEXT) AS item, unnest(range(doc.start, doc.start + doc.width)) AS word_no
        FROM windows AS doc
        JOIN windows AS item ON doc.passage = item.passage AND item.is_item AND NOT doc.is_item)
    GROUP BY row_no)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM worded
LEFT JOIN hits ON hits.row_no = worded.row_no
WHERE NOT is_item
