"""Brute-force DuckDB reference queries for the corpus jobs."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, len(next) AS size, array_to_string(next, ' ') AS phrase
    FROM ahead WHERE is_item AND len(next) = least(n_words, 10)
), phrases AS (
    SELECT id, place, array_to_string(next[1:size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) AS sizes ON size <= len(next) WHERE NOT is_item
), hits AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS place
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""
