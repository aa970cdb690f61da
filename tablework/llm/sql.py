"""DuckDB reference SQL for the corpus queries that have exact results, run against the same tables."""

_WORDS_CTE = r"""
    texts AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
    windows AS (
        SELECT doc_id, place, word, count(*) OVER ahead AS width, md5(string_agg(word, ' ') OVER ahead) AS content
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    counted AS (SELECT *, width = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows),
    marked AS (
        SELECT doc_id, place, word, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS cut
        FROM counted),
    runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM marked WHERE cut),
    spans AS (
        SELECT doc_id, {{'start_word': min(place) - 1, 'end_word': max(place)}} AS span FROM runs GROUP BY doc_id, run),
    totals AS (
        SELECT doc_id, count(*) FILTER (cut) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT cut) AS kept
        FROM marked GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256,
    coalesce(spans, []) AS removed_spans
FROM texts LEFT JOIN totals USING (doc_id)
    LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS spans FROM spans GROUP BY doc_id) USING (doc_id)
"""

QUALITY_METRICS = rf"""
WITH {_WORDS_CTE},
    triples AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS content
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
    counted AS (SELECT doc_id, place, count(content) OVER (PARTITION BY doc_id, content) > 1 AS repeats FROM triples),
    covered AS (
        SELECT doc_id FROM counted QUALIFY bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)),
    lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts),
    measures AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            (SELECT count(*) - count(DISTINCT line) FROM lines
             WHERE lines.doc_id = texts.doc_id AND regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
            (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
        FROM texts)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measures
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
    holders AS (
        SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS holder
        FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN holder <> page_id THEN 'revisit' ELSE 'response' END AS record_type, nullif(holder, page_id) AS refers_to,
    coalesce(nullif(url, ''), 'about:blank') AS url
FROM holders
"""
