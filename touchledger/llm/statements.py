"""Reference DuckDB queries for the jobs that can be expressed in SQL. They use all-pairs comparisons, so they only suit
small tables. The tests validate job output against them.
"""

from __future__ import annotations

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_CONNECTED_COMPONENTS_SQL = """
reach(id, reached) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, other FROM reach JOIN links ON reached = one
),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS_SQL.format(text=_LOWER_ASCII_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS start FROM texts WHERE len(words) > 0)
),
nodes AS (SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
pairs AS (
    SELECT a.id AS one, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed
),
judged AS (SELECT *, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM passages),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
