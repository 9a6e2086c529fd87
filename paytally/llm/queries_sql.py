"""DuckDB SQL reference implementations of some of the predefined queries."""

_LOWERED = "translate(coalesce(text, ''), upper('{0}'), '{0}')".format(
    "abcdefghijklmnopqrstuvwxyz"
)

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
    ])) AS shingles
    FROM texts
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(shingles = [], doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), passages AS (
    SELECT item, size,
        unnest([words[i : i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([words[i : i + size - 1] FOR i IN generate_series(1, len(words) - size + 1)]) AS run
    FROM texts, (SELECT DISTINCT size FROM passages)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM runs JOIN passages USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
