"""Reference implementations of some corpus jobs, in plain DuckDB SQL over the input tables.

The queries favour clarity over speed and share no code with the jobs, so tests can use them to
verify the jobs' output independently.
"""

ARCHIVE_PAGES_SQL = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5)) & 31) + 1
           ]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM digested
"""

STRIP_BOILERPLATE_SQL = """
WITH split AS (SELECT doc_id, coalesce(source, '') AS host, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, host, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
bare AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
totals AS (SELECT host, count(*) AS pages FROM split GROUP BY host),
verdicts AS (
    SELECT host, content,
           content <> '' AND count(DISTINCT doc_id) >= 4 AND count(DISTINCT doc_id) / pages > 0.02 AS goes
    FROM bare JOIN totals USING (host) GROUP BY host, content, pages
)
SELECT doc_id, source,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''), NULL) AS text,
       count(line) AS n_lines, count(line) FILTER (goes) AS n_dropped
FROM documents LEFT JOIN bare USING (doc_id) LEFT JOIN verdicts USING (host, content)
GROUP BY doc_id, source
"""

CUT_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(parts) AS n_words, len(parts) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS parts
    FROM texts
),
words AS (
    SELECT * EXCLUDE (parts), len(parts) AS n, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
windows AS (
    SELECT DISTINCT item_id, run, len(run) AS width FROM ahead WHERE doc_id IS NULL AND len(run) = least(n, 10)
),
places AS (
    SELECT doc_id, place, run[:width] AS run FROM ahead, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM places JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id, len(parts) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""
