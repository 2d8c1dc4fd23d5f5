"""Reference queries in DuckDB SQL, used by the tests to compute expected results."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT doc_id, unnest(list_distinct([
            array_to_string(words[start : start + 4], ' ')
            FOR start IN range(1, greatest(len(words) - 3, 2))
        ])) AS shingle
        FROM words
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id
    ), sized AS (
        SELECT * FROM shingles JOIN sizes USING (doc_id)
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized AS a JOIN sized AS b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached (doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT other, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, size AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, size
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT
            page_id,
            strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
                AS refers_to
        FROM pages
    )
    SELECT
        * EXCLUDE (refers_to),
        if(refers_to IS NULL, 'response', 'revisit') AS record_type,
        refers_to
    FROM payloads
"""

DEDUPLICATED_LINES_SQL = r"""
    WITH numbered AS (
        SELECT doc_id, unnest(parts) AS content, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ), lines AS (
        SELECT
            *,
            row_number() OVER (ORDER BY doc_id, number) AS line,
            list_distinct(regexp_extract_all(lower(content), '[^ \t\r]+')) AS tokens
        FROM numbered
    ), tokens AS (
        SELECT line, len(tokens) AS size, unnest(tokens) AS token FROM lines
    ), removed AS (
        SELECT DISTINCT a.line, true AS is_removed
        FROM tokens AS a
        JOIN tokens AS b
            ON a.token = b.token AND a.line > b.line
            AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
        GROUP BY a.line, b.line, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    )
    SELECT
        doc_id,
        coalesce(
            string_agg(content, chr(10) ORDER BY number) FILTER (is_removed IS NULL),
            if(count(content) > 0, '', NULL)
        ) AS text,
        count(*) FILTER (is_removed IS NULL AND len(tokens) > 0)::INT AS lines_kept,
        count(is_removed)::INT AS lines_removed
    FROM documents
    LEFT JOIN lines USING (doc_id)
    LEFT JOIN removed USING (line)
    GROUP BY doc_id
"""
