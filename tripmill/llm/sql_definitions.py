"""DuckDB versions of the corpus queries expressible in SQL, for validating results without Spark."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind,
           id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
placed AS (
    SELECT kind, id, least(len(words), 10) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM placed
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + i.width)) AS place
    FROM runs d
    JOIN runs i ON i.word = d.word AND i.run = d.run[1:i.width] AND len(i.run) = i.width
    WHERE d.kind = 'document' AND i.kind = 'item'
),
totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts
LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""

EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               )
           ) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts
    LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS left_id, b.doc_id AS right_id, count(*) AS overlap
    FROM shingles a
    JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT left_id, right_id
    FROM shared
    JOIN sizes a ON a.doc_id = left_id
    JOIN sizes b ON b.doc_id = right_id
    WHERE 100 * overlap >= 90 * (a.n_shingles + b.n_shingles - overlap)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, right_id FROM reach JOIN links ON left_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes
JOIN reach USING (doc_id)
GROUP BY ALL
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
referring AS (
    SELECT *,
           if(payload_bytes >= 100,
              nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id),
              NULL) AS refers_to
    FROM payloads
)
SELECT page_id,
       payload_bytes,
       payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type,
       refers_to,
       NULL::VARCHAR AS problem
FROM referring
"""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract(coalesce(url, ''), '://[^?#]*([^#]*)', 1) AS query
    FROM pages
),
sites(site, prefix, action) AS (
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')
),
patterns(pattern, regex) AS (
    VALUES ('||casino-', '^([^/?]*\.)?casino-'),
           ('-bets.', '-bets\.'),
           ('-pills.', '-pills\.'),
           ('||adult-', '^([^/?]*\.)?adult-'),
           ('||spam-', '^([^/?]*\.)?spam-'),
           ('||ads-', '^([^/?]*\.)?ads-'),
           ('||ads.', '^([^/?]*\.)?ads\.')
)
SELECT page_id,
       host,
       path,
       site || prefix AS rule,
       coalesce(action, if(pattern IS NULL, 'allow', 'block')) AS verdict,
       coalesce('||' || site || prefix, pattern) AS pattern
FROM parts
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
LEFT JOIN patterns p ON regexp_matches(host || path || query, regex)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY len(site || prefix) DESC, len(p.pattern) DESC, p.pattern DESC
) = 1
"""
