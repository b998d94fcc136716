-- Every pair of documents with a common shingle is compared, which suits small tables only.
WITH RECURSIVE
split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlaps_of AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM overlaps_of JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    n_shingles,
    min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id AND other <> doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
