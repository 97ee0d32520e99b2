-- Each document's group of near copies, from the exact similarity of all pairs that share a shingle.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
runs AS (
    SELECT DISTINCT row_no, doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY row_no ORDER BY start ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS shingle
    FROM (SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS start FROM worded)
    QUALIFY start = 0 OR start + 5 <= n),
held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM runs),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held AS one
    JOIN held AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.row_no, other.row_no, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM worded
LEFT JOIN (SELECT DISTINCT row_no, size FROM held) USING (row_no)
LEFT JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
