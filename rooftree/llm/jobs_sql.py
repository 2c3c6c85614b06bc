"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""

_WORDS_SQL = r"""
regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[start : start + size - 1] FOR start IN range(1, len(words) - size + 2)]) AS gram
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, start, word,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM places JOIN windows ON word = gram[1] AND (size = 1 OR ahead[2] = gram[2]) WHERE ahead[: size] = gram
),
found AS (SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS ids FROM hits GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
