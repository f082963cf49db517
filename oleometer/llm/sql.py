"""Brute-force DuckDB SQL reference implementations of the exact parts of the corpus queries."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_SHINGLES = """list_distinct(
    [concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
     FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)])"""

ARCHIVE_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
)
SELECT *, if(payload_bytes >= 1000 AND row_number() OVER copies > 1, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first(page_id) OVER copies, NULL) AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id DESC NULLS LAST)
"""

LICENCE_FAMILY_NAMES = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT row_no, start,
           CASE word || ' ' || lead(word) OVER onward
               WHEN 'apache license' THEN 'apache' WHEN 'cc by' THEN 'cc-by' WHEN 'mit license' THEN 'mit'
               WHEN 'gnu general' THEN
                   if(lead(word, 2) OVER onward = 'public' AND lead(word, 3) OVER onward = 'license', 'gpl', NULL)
           END AS label
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM split)
    WINDOW onward AS (PARTITION BY row_no ORDER BY start)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_SHINGLES} AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
), postings AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no AS one, other.row_no AS other
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reachable AS (
    SELECT row_no, doc_id AS reached FROM sets
    UNION SELECT other, reached FROM reachable JOIN links ON row_no = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT row_no, min(reached) AS component_id FROM reachable GROUP BY row_no) USING (row_no)
"""

# DuckDB has no CRC-32 function, so this reads `documents_with_folds`, which adds a precomputed `held_out` column.
UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, held_out, list_append({_WORDS}, ' ') AS tokens
    FROM documents_with_folds
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (SELECT coalesce(sum(seen + 0.1), 0) + 0.1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
"""

BENCHMARK_LEAKS = rf"""
WITH sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, {_SHINGLES} AS shingles
    FROM (
        SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\p{{L}}\p{{N}}\p{{M}}]+') AS words
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT true, item_id, text FROM benchmark)
    )
), postings AS (
    SELECT row_no, is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), contained AS (
    SELECT doc.row_no, item.id AS item_id, count(*) / item.size AS containment
    FROM postings AS doc JOIN postings AS item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.row_no, item.row_no, item.id, item.size
    HAVING 10 * count(*) >= 8 * item.size
)
SELECT id AS doc_id, count(containment) > 0 AS contaminated, list_sort(list_distinct(list(item_id))) AS item_ids,
       coalesce(max(containment), 0) AS containment
FROM sets LEFT JOIN contained USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id
"""
