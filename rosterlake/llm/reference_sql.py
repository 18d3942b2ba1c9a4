"""DuckDB SQL reference implementations of selected queries, written for clarity over speed."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda first: array_to_string(words[first:first + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
), digested AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(1, 160, 5), lambda place: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, place, 5))::INT + 1, 1)), '')
        AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to
FROM digested
"""
