"""DuckDB reference implementations of the corpus queries expressible in SQL. For small tables."""

JACCARD_JOIN = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct([
        array_to_string(words[place : place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), held AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id AS reached_id FROM sets
    UNION
    SELECT other, reached_id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(reached_id) AS component_id FROM reached GROUP BY row_no)
    USING (row_no)
"""
