"""Reference implementations of the corpus jobs in plain DuckDB SQL, intended for small tables."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_PUNCTUATION_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

LINES_KEPT = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
              AND doc_id < max(doc_id) OVER same_key AS dropped
    FROM keyed WINDOW same_key AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_PUNCTUATION_TOKEN_PATTERN}) AS words, least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size, words[start : start + size - 1] AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start)
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_PUNCTUATION_TOKEN_PATTERN}) AS words FROM documents
), phrases AS (
    SELECT doc_id, unnest(list_transform(range(1, len(words) - size + 2),
                                         lambda i: {{'start': i, 'phrase': words[i : i + size - 1]}}), max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase)
), summed AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, summed.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN summed USING (doc_id)
"""

SIMILARITY_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 4, sign(len(words))) + 1),
                                                lambda i: array_to_string(words[i : i + 4], ' '))) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
), groups AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS group_size FROM reach GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept, group_size
FROM sets JOIN groups USING (doc_id)
"""
