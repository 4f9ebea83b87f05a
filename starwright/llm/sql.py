"""DuckDB queries for the parts of the corpus reports that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

TEXT_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER text AS second, lead(word, 2) OVER text AS third
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT covered) FROM repeated r WHERE r.doc_id = split.doc_id) AS n_repeat_words
FROM split
"""

# Connected components of the symmetric edge list `links` (a, b), labelled by the minimum reachable id.
_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON other = a
), components AS (SELECT id, min(other) AS smallest FROM reach GROUP BY id)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place : place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), {_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents d LEFT JOIN components ON id = doc_id
"""

VECTOR_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding])
        AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""
