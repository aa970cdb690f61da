"""DuckDB equivalents of the text queries, run against views named after the source tables.

DuckDB strips accents but lacks Unicode compatibility normalization, so results only match for text without
compatibility characters such as ligatures.
"""

_LINES = r"""
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT doc_id, string_split_regex(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
          FROM documents WHERE text <> '')"""

NUMBERED_LINES = f"SELECT doc_id || '.txt' AS file_name, line_no, line FROM ({_LINES})"

DOCUMENT_POSTINGS = rf"""
    SELECT word, doc_id, list_sort(list(DISTINCT line_no)) AS line_numbers
    FROM (SELECT doc_id, line_no,
                 unnest(regexp_extract_all(lower(strip_accents(line)), '[\pL\p{{Nl}}\p{{Nd}}]+')) AS word
          FROM ({_LINES}))
    WHERE word NOT IN (SELECT lower(regexp_replace(entry_key, '^\s+|\s+$', '', 'g'))
                       FROM lookup_entries WHERE list_name = 'stop_word')
    GROUP BY word, doc_id"""

INVERTED_INDEX = f"""
    SELECT word, string_agg('(' || doc_id || '.txt, ' || array_to_string(line_numbers, ', ') || ')', ' '
                            ORDER BY doc_id || '.txt') AS postings
    FROM ({DOCUMENT_POSTINGS}) GROUP BY word"""
