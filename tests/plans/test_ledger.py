import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest

from tablework.plans.ledger import changes, users, validation
from tablework.plans.ledger.changes import REQUEST_SCHEMA, TRANSACTION_SCHEMA
from tablework.plans.ledger.request_stream import process_request_stream
from tablework.sources.versions import read_published
from tests.support import collect_tuples

OPENING_DATE = date(2025, 4, 1)
INITIAL_TRANSACTIONS = [
    (n, n % 3, "stored", 10.0, "rent", OPENING_DATE, OPENING_DATE, None)
    for n in range(25)
] + [(90, 9, "x", 1.0, "y", OPENING_DATE, OPENING_DATE, OPENING_DATE)]


def make_request(
    request_id: int,
    kind: str,
    user_id: int,
    transaction_id=None,
    body=(None,) * 4,
    name=None,
) -> tuple:
    return (
        request_id,
        datetime(2025, 5, 1, tzinfo=UTC) + timedelta(hours=request_id),
        kind,
        user_id,
        name,
        transaction_id,
        *body,
    )


def generate_request_log(seed: int) -> list[tuple]:
    """Generate a shuffled request log with duplicates.

    Uses few ids and users so that requests often target rows that are missing, deleted or owned by another user.
    """
    rng = random.Random(seed)
    kinds = rng.choices(
        ["create", "update", "delete", "get", "Update"], [4, 8, 1, 1, 1], k=300
    )
    log = [make_request(300, "delete", 9, 90)]
    for request_id, kind in enumerate(kinds):
        body = (
            f"entry {request_id}",
            rng.choice([None, *map(float, range(12))]),
            rng.choice("abcde"),
            OPENING_DATE,
        )
        log.append(
            make_request(
                request_id, kind, rng.randrange(3), rng.choice([None, *range(50)]), body
            )
        )
    return rng.sample(log + log[:60], len(log) + 60)


def apply_requests_sequentially(log: list[tuple]) -> list[tuple]:
    table = {row[0]: row for row in INITIAL_TRANSACTIONS}
    used_keys = {None, *table}
    for _, received_at, kind, user_id, _, key, *body in sorted(
        set(log), key=lambda row: row[0]
    ):
        is_owner = key in table and table[key][1] == user_id
        if kind == "create" and key not in used_keys:
            used_keys.add(key)
            table[key] = (key, user_id, *body, received_at.date(), received_at.date())
        elif kind == "update" and is_owner:
            table[key] = (key, user_id, *body, table[key][6], received_at.date())
        elif kind == "delete" and is_owner:
            del table[key]
    return sorted(table.values())


@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_applying_requests_sequentially(frame, tmp_path, seed):
    log = generate_request_log(seed)
    for requests in (log[:150], log, log):
        merged = changes.merge_requests(
            frame(INITIAL_TRANSACTIONS, TRANSACTION_SCHEMA),
            frame(requests, REQUEST_SCHEMA),
            str(tmp_path),
        )
        assert collect_tuples(merged) == apply_requests_sequentially(requests)


def test_incremental_merges_match_full_log_replay(frame, tmp_path):
    log = sorted(generate_request_log(4), key=lambda row: row[0])
    initial_df = frame(INITIAL_TRANSACTIONS, TRANSACTION_SCHEMA)
    for start, end in ((0, 200), (200, 203), (203, len(log))):
        merged = changes.merge_requests(
            initial_df, frame(log[start:end], REQUEST_SCHEMA), str(tmp_path)
        )
        assert collect_tuples(merged) == apply_requests_sequentially(log[:end])


def test_invalid_submissions_are_quarantined_with_every_error(spark, frame, tmp_path):
    valid_request = make_request(1, "create", 1, 1, ("a", math.inf, "b", OPENING_DATE))
    invalid_request = make_request(2, "update", 1, 1, ("\t\n", math.nan, "", None))
    requests = frame(
        [
            valid_request,
            invalid_request,
            invalid_request,
            make_request(3, "delete", 1, 1),
        ],
        REQUEST_SCHEMA,
    )
    results = collect_tuples(
        validation.validate_submissions(
            requests, f"{tmp_path}/valid", f"{tmp_path}/invalid"
        )
    )
    assert [
        (request_id, len(errors), is_valid)
        for request_id, _, errors, is_valid in results
    ] == [(1, 0, True), (2, 4, False)]
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/valid").select("request_id")
    ) == [(1,)]
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/invalid").select("errors")
    ) == [(results[1][2],)]


def test_usernames_are_unique_across_runs(frame, tmp_path):
    def register(names: dict) -> list[str]:
        registrations = frame(
            [
                make_request(request_id, "register", request_id, name=name)
                for request_id, name in names.items()
            ],
            REQUEST_SCHEMA,
        )
        return [
            row[3]
            for row in collect_tuples(
                users.register_users(registrations, str(tmp_path))
            )
        ]

    assert register({1: "kim", 2: "kim", 3: "", 4: None}) == [
        "accepted",
        "name_taken",
        "accepted",
        "no_name",
    ]
    assert register({5: "kim", 6: "Kim"}) == ["name_taken", "accepted"]
