"""DuckDB SQL for the ledger queries. Expects views named after the source tables."""

_REQUESTS = "SELECT DISTINCT *, (received_at AT TIME ZONE 'UTC')::DATE AS day FROM ledger_requests"
_BODY = "description, amount, category, transaction_date"
_NEWEST_FIRST = "ORDER BY transaction_date DESC NULLS LAST, transaction_id"


def _is_blank(column: str) -> str:
    return rf"regexp_full_match(coalesce({column}, ''), '[\s\pZ\v\x85]*')"


def _apply_requests_sql(requests_sql: str) -> str:
    return f"""
    WITH requests AS ({requests_sql}),
    origins AS (
        SELECT *, '-infinity'::DOUBLE AS born FROM ledger_transactions
        UNION ALL
        SELECT transaction_id, user_id, {_BODY}, day, day, request_id FROM requests
        WHERE request_kind = 'create' AND transaction_id IS NOT NULL
          AND transaction_id NOT IN (SELECT transaction_id FROM ledger_transactions)
        QUALIFY request_id = min(request_id) OVER (PARTITION BY transaction_id)),
    states AS (
        SELECT *, 'origin' AS request_kind FROM origins
        UNION ALL
        SELECT transaction_id, user_id, r.description, r.amount, r.category, r.transaction_date,
               created_at, day, request_id, request_kind
        FROM requests r JOIN origins USING (transaction_id, user_id)
        WHERE request_kind IN ('update', 'delete') AND request_id > born)
    SELECT * EXCLUDE (born, request_kind) FROM states WINDOW life AS (PARTITION BY transaction_id)
    QUALIFY born = max(born) OVER life AND NOT bool_or(request_kind = 'delete') OVER life"""


def _top_categories_sql(transactions_sql: str) -> str:
    return f"""
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY total_amount DESC, category))::INT AS place,
           category, total_amount
    FROM (SELECT user_id, category, round(sum(amount::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS total_amount
          FROM ({transactions_sql}) WHERE category IS NOT NULL AND isfinite(amount) GROUP BY ALL)
    QUALIFY place <= 3"""


REQUEST_VALIDATION = f"""
    SELECT request_id, user_id, list_filter([
               CASE WHEN {_is_blank("description")} THEN 'Description is required.' END,
               CASE WHEN amount IS NULL OR isnan(amount) OR amount <= 0
                    THEN 'Amount must be greater than zero.' END,
               CASE WHEN {_is_blank("category")} THEN 'Category is required.' END,
               CASE WHEN transaction_date IS NULL THEN 'Transaction date is required.' END
           ], lambda message: message IS NOT NULL) AS errors,
           len(errors) = 0 AS is_valid
    FROM ({_REQUESTS}) WHERE request_kind IN ('create', 'update')"""

TRANSACTIONS_AFTER_REQUESTS = _apply_requests_sql(_REQUESTS)

TOP_CATEGORIES = _top_categories_sql("SELECT * FROM ledger_transactions")

TOP_CATEGORIES_AFTER_VALID_REQUESTS = _top_categories_sql(
    _apply_requests_sql(
        f"{_REQUESTS} WHERE request_id NOT IN (SELECT request_id FROM ({REQUEST_VALIDATION}) WHERE NOT is_valid)"
    )
)

USER_REGISTRATION = f"""
    SELECT request_id, user_id, username,
           CASE WHEN username IS NULL THEN 'no_name'
                WHEN request_id = min(request_id) OVER (PARTITION BY username) THEN 'accepted'
                ELSE 'name_taken' END AS status,
           CASE WHEN status = 'accepted' THEN day END AS created_at
    FROM ({_REQUESTS}) WHERE request_kind = 'register'"""

USER_STATEMENTS = f"""
    SELECT transaction_id, user_id, username,
           row_number() OVER (PARTITION BY user_id {_NEWEST_FIRST}) AS line_no, {_BODY}
    FROM ledger_transactions
    JOIN (SELECT user_id, arg_min(username, request_id) AS username
          FROM ({USER_REGISTRATION}) WHERE status = 'accepted' GROUP BY user_id) USING (user_id)"""

OWNED_LOOKUP = f"""
    SELECT request_id, r.user_id, r.transaction_id, t.user_id IS NOT NULL AS found, {_BODY}
    FROM (SELECT request_id, user_id, transaction_id FROM ({_REQUESTS}) WHERE request_kind = 'get') r
    LEFT JOIN ledger_transactions t ON t.transaction_id = r.transaction_id AND t.user_id = r.user_id"""

ORDERED_SLICES = f"""
    WITH numbered AS (
        SELECT row_number() OVER ({_NEWEST_FIRST}) - 1 AS row_no, transaction_id, transaction_date, amount
        FROM ledger_transactions)
    SELECT 'head' AS slice_name, * FROM numbered WHERE row_no < 3
    UNION ALL SELECT 'inner', * FROM numbered WHERE row_no BETWEEN 1 AND 4
    UNION ALL SELECT 'tail', * FROM numbered WHERE row_no >= (SELECT count(*) - 2 FROM numbered)"""

WAIT_STATES = """
    WITH RECURSIVE waits AS (
        SELECT r.user_id, arg_max(t.user_id, request_id) AS waits_for
        FROM ledger_requests r JOIN ledger_transactions t USING (transaction_id)
        WHERE request_kind IN ('update', 'delete') AND r.user_id <> t.user_id GROUP BY r.user_id),
    reaches(user_id, reached) AS (
        SELECT * FROM waits
        UNION SELECT r.user_id, w.waits_for FROM reaches r JOIN waits w ON w.user_id = r.reached),
    cycles AS (
        SELECT user_id, bool_or(reached = user_id) AS on_cycle, min(reached) AS cycle_id, count(*) AS cycle_length
        FROM reaches WHERE reached IN (SELECT user_id FROM reaches WHERE reached = user_id) GROUP BY user_id)
    SELECT user_id, waits_for,
           CASE WHEN on_cycle THEN 'on_cycle' WHEN NOT on_cycle THEN 'behind_cycle' ELSE 'free' END AS wait_state,
           cycle_id, cycle_length
    FROM waits LEFT JOIN cycles USING (user_id)"""
