"""Naive DuckDB reference queries for the corpus reports that SQL can express exactly."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        row_number() OVER same AS place, first_value(page_id) OVER same AS original
    FROM pages WINDOW same AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
), digits AS (
    SELECT hex, i,
        CAST('0x' || substr(hex, i // 4 * 5 + 1, 5) AS BIGINT) >> (15 - i % 4 * 5) AS bits
    FROM (SELECT hex, unnest(range(32)) AS i FROM (SELECT DISTINCT hex FROM payloads))
), digests AS (
    SELECT hex,
        string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', bits % 32 + 1, 1), '' ORDER BY i)
            AS payload_digest
    FROM digits GROUP BY hex
)
SELECT page_id, payload_bytes, payload_digest,
    IF(place = 1, 'response', 'revisit') AS record_type, IF(place = 1, NULL, original) AS refers_to
FROM payloads JOIN digests USING (hex)"""

DEDUPLICATED_LINES = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, translate(trim(line, {_WHITE_SPACE}), {_CASES}) AS key
    FROM (SELECT id, doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS i FROM numbered)
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM lines LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY id, doc_id"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id,
        regexp_extract_all(translate(coalesce(text, ''), {_CASES}), {_WORD}) AS parts
    FROM documents
), words AS (
    SELECT id, len(parts) AS n, unnest(parts) AS word, unnest(range(len(parts))) AS i FROM numbered
), shingles AS MATERIALIZED (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY id ORDER BY i) QUALIFY i = 0 OR i + 3 <= n
), sizes AS MATERIALIZED (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), common AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.id <> y.id GROUP BY a, b
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * n >= 90 * (x.size + y.size - n)
), reached(id, doc_id) AS (
    SELECT id, doc_id FROM numbered UNION SELECT b, doc_id FROM reached JOIN links ON a = id
)
SELECT n.doc_id, coalesce(size, 0) AS n_shingles, min(r.doc_id) AS component_id
FROM numbered n JOIN reached r USING (id) LEFT JOIN sizes USING (id) GROUP BY id, n.doc_id, size"""

DEDUPLICATED_SPANS = f"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id,
        regexp_extract_all(coalesce(text, ''), {_WORD}) AS parts
    FROM documents
), words AS (
    SELECT id, doc_id, unnest(parts) AS word, unnest(range(len(parts))) AS i FROM numbered
), windows AS (
    SELECT *, {" || ' ' || ".join(f"lead(word, {offset}) OVER w" for offset in range(13))} AS run
    FROM words WINDOW w AS (PARTITION BY id ORDER BY i)
), repeats AS (
    SELECT *,
        run IS NOT NULL AND coalesce(min(doc_id) OVER (PARTITION BY run) < doc_id, false) AS hit
    FROM windows
), judged AS (
    SELECT *, bool_or(hit) OVER (PARTITION BY id ORDER BY i ROWS 12 PRECEDING) AS removed
    FROM repeats
), cleaned AS (
    SELECT id, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY i) FILTER (NOT removed) AS kept
    FROM judged GROUP BY id
)
SELECT doc_id, len(parts) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM numbered LEFT JOIN cleaned USING (id)"""
