"""DuckDB SQL reference implementations of selected corpus jobs.

The queries favour clarity over speed and share no code with the jobs.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id, 'revisit', 'response')
        AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

BASE_RULES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 3)) AS start,
            unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE sets AS (
    SELECT
        doc_id,
        list_sort(list_distinct([
            array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
        ])) AS shingles
    FROM (
        SELECT
            doc_id,
            regexp_extract_all(
                translate(
                    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
                ),
                '[^\x20\x09-\x0D]+'
            ) AS words
        FROM documents
    )
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members AS a
    JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    component_id,
    if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
