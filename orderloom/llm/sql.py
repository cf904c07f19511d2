"""Brute-force DuckDB SQL implementations of corpus queries, used as references in tests."""

# Operates on hex-encoded text, two characters per byte.
REPEATED_PASSAGES_REMOVED = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(length(digits) // 2)) AS place,
           unnest([digits[2 * n + 1 : 2 * n + 200] FOR n IN range(length(digits) // 2)]) AS onward
    FROM texts
),
judged AS (
    SELECT doc_id, place, onward[1:2] AS byte,
           length(onward) = 200
               AND row_number() OVER (PARTITION BY onward ORDER BY doc_id, place) > 1 AS is_repeat
    FROM bytes
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM judged
),
marked AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes one ON one.doc_id = shared.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * common >= 75 * (one.n_shingles + other.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
