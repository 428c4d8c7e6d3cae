"""DuckDB equivalents of the corpus queries that can be expressed in SQL. They read views named after the tables."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""

# Covers the license_mentions columns through base_labels.
BASE_LICENSE_MENTIONS_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), places AS (
    SELECT doc_id, place - 1 AS word,
           CASE WHEN words[place : place + 1] = ['mit', 'license'] THEN 'mit'
                WHEN words[place : place + 1] = ['apache', 'license'] THEN 'apache'
                WHEN words[place : place + 2] = ['general', 'public', 'license'] THEN 'gpl' END AS label
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM docs WHERE list_contains(words, 'license'))
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""

# Covers the secret_spans columns through n_hex.
BASE_SECRET_COUNTS_SQL = f"""
SELECT doc_id,
       len([s FOR s IN regexp_extract_all(
           {_LOWERED}, '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
       ) IF length(s) >= 6]) AS n_assign,
       len([s FOR s IN regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') IF length(s) >= 20]) AS n_access,
       len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{{24,}}')) AS n_hex
FROM documents
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n,
           unnest([array_to_string(words[k : k + n - 1], ' ') FOR k IN range(1, len(words) - n + 2)]) AS phrase
    FROM items
    WHERE n > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[k : k + n - 1], ' ') FOR k IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS word FROM places JOIN windows USING (phrase)
), stretches AS (
    SELECT doc_id, {{'start': min(word) - 1, 'end': max(word)}} AS span
    FROM (SELECT *, word - dense_rank() OVER (PARTITION BY doc_id ORDER BY word) AS n_missed FROM hits)
    GROUP BY doc_id, n_missed
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated,
       coalesce((SELECT list(span ORDER BY span) FROM stretches s WHERE s.doc_id = d.doc_id), []) AS spans
FROM (SELECT doc_id, len(words) AS n_words FROM docs) d LEFT JOIN hits USING (doc_id)
GROUP BY d.doc_id, n_words
"""
