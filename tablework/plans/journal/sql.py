"""DuckDB SQL for the journal queries. Expects views named after the source tables."""


def _text_field(name: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN nullif(doc ->> '$.{name}', '') END AS {name}"


INGEST_OUTCOMES = f"""
    WITH requests AS MATERIALIZED (
        SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS doc
        FROM journal_requests),
    judged AS MATERIALIZED (
        SELECT request_id, received_at, {_text_field("text")}, {_text_field("file_data")},
               {_text_field("file_name")}, {_text_field("content_type")},
               file_data IS NOT NULL AND file_name IS NOT NULL AS attached,
               CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_request'
                    WHEN text IS NULL THEN 'missing_text'
                    WHEN attached AND NOT regexp_full_match(
                        file_data, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
                    THEN 'bad_file' ELSE 'saved' END AS status
        FROM requests),
    files AS (
        SELECT request_id, file_name, content_type,
               'uploads/' || request_id || '/' || file_name AS object_key,
               octet_length(from_base64(file_data)) AS file_size, sha1(from_base64(file_data)) AS file_sha1
        FROM judged WHERE status = 'saved' AND attached)
    SELECT request_id AS entry_id, status, if(status = 'saved', text, NULL) AS text,
           if(status = 'saved', received_at AT TIME ZONE 'UTC', NULL) AS created_at,
           files.* EXCLUDE (request_id)
    FROM judged LEFT JOIN files USING (request_id)"""

ENTRY_LISTING = rf"""
    SELECT entry_id, row_number() OVER (ORDER BY created_at DESC, entry_id) AS list_no, created_at,
           if(length(text) > 100, left(text, 100) || '…', text) AS preview,
           if(viewable, lower(file_name), NULL) AS file_name,
           if(viewable, content_type, NULL) AS content_type, if(viewable, object_key, NULL) AS object_key
    FROM (SELECT *, regexp_matches(lower(file_name), '\.(png|jpg|jpeg|gif|pdf)$') AS viewable
          FROM ({INGEST_OUTCOMES}) WHERE status = 'saved')"""

ENTRY_DETAILS = f"""
    SELECT entry_id, status = 'saved' AS found, text, created_at, file_name, object_key,
           if(object_key IS NULL, NULL, coalesce(content_type, 'application/octet-stream')) AS content_type,
           file_size
    FROM ({INGEST_OUTCOMES})"""
