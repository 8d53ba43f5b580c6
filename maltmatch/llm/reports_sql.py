"""DuckDB queries for the jobs in :mod:`maltmatch.llm.reports` that can be expressed in SQL."""

import string

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM items WHERE size > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest(list_transform(range(1, len(words) - size + 2),
            lambda i: array_to_string(words[i:i + size - 1], ' '))) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

# Covers only the license report columns that can be derived from license family names alone.
LICENSE_MENTIONS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS_SQL} AS words FROM documents),
names (label, name) AS (VALUES
    ('gpl', 'gnu general public license '), ('apache', 'apache license '),
    ('cc-by', 'cc by '), ('mit', 'mit license ')),
phrases AS (
    SELECT row, place, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS phrase
    FROM (SELECT row, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)),
mentions AS (SELECT * FROM phrases JOIN names ON starts_with(phrase, name))
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT row, doc_id, len(words) AS n_words FROM docs) LEFT JOIN mentions USING (row)
GROUP BY row, doc_id, n_words"""
