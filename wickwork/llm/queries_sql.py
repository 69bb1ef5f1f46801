"""DuckDB SQL equivalents of the corpus reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0
), windows AS (
    SELECT item, words[start : start + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
), occurrences AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[place : place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM occurrences JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
