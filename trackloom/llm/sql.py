"""Simple DuckDB reference queries that tests use to verify the results of the text processing jobs."""

from string import ascii_lowercase, ascii_uppercase

from trackloom.llm.license_notices import LICENSE_NAMES

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2)) IF len(w) > 0]
    ) AS s FROM words),
members AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""

NAMED_LICENSES = f"""
WITH words AS (SELECT doc_id, {_WORDS} AS w FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(w))) AS place,
           unnest([array_to_string(w[i + 1:i + 4], ' ') FOR i IN range(len(w))]) AS ahead
    FROM words),
found AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places JOIN (VALUES {", ".join(map(repr, LICENSE_NAMES.items()))}) AS names(name, label)
        ON starts_with(ahead || ' ', name || ' ')
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM words LEFT JOIN found USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, unnest([w[i:i + 12] FOR i IN range(1, greatest(len(w) - 11, 2))]) AS phrase
    FROM items WHERE len(w) > 0),
places AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest([w[i + 1:i + n] FOR i IN range(len(w))]) AS phrase
    FROM docs, (SELECT DISTINCT len(phrase) AS n FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS word
    FROM places JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
