WITH RECURSIVE words AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))])
            AS shingle
    FROM words
    WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingles a
    JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id
    JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n, y.n
    HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reachable
JOIN sizes USING (doc_id)
GROUP BY ALL
