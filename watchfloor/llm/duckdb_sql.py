"""Brute-force DuckDB reference queries for the results of :mod:`watchfloor.llm.queries` that SQL can express."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS w
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS gram
  FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
pairs AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap FROM shingles x JOIN shingles y USING (gram) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * overlap >= 75 * (x.n + y.n - overlap)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other),
components AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM components LEFT JOIN sizes USING (doc_id)"""

# Word-level metrics used by the quality rules. The remaining metrics need Zstandard, which is unavailable in SQL.
WORD_MEASURES = f"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, {_WORD_PATTERN}) AS w,
    [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS filled
  FROM documents),
runs AS (
  SELECT doc_id, unnest(range(1, len(w) - 6)) AS place,
    unnest([array_to_string(w[i:i + 7], ' ') FOR i IN range(1, len(w) - 6)]) AS run
  FROM texts),
twice AS (SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT word) AS n FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM twice)
  GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
  len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(filled) - len(list_distinct(filled)) AS n_dup_lines,
  coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""

_INDEXED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_INDEXED_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_INDEXED_WORDS} AS w FROM benchmark),
windows AS (
  SELECT item_id::VARCHAR AS item, least(len(w), 10) AS width,
    unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
  FROM items WHERE len(w) > 0),
stretches AS (
  SELECT doc, unnest(range(1, len(w) - width + 2)) AS place,
    unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS phrase
  FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
  SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT doc, item, unnest(range(place, place + width)) AS word FROM stretches JOIN windows USING (phrase))
  GROUP BY doc)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc)"""
