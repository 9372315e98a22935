"""Reference DuckDB SQL for reports in ``queries``, which the tests compare against. Assumes unique ids."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT})
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

# Returns every column of the contamination report except the near-match count, ``n_near_items``.
EXACT_CONTAMINATION = rf"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 13) AS n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM items WHERE len(w) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place FROM phrases JOIN windows USING (phrase))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
