"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(frame: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, converting timezone-aware timestamps to naive UTC regardless of the local time zone."""
    rows = _normalize_rows(frame.toArrow())
    return sorted(rows, key=lambda row: [row[name] for name in order_by])


def collect_tuples(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    rows = [tuple(row.values()) for row in collect_dicts(frame)]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB with a view for each Parquet table in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(frame: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result, ignoring row order."""
    expected = run_sql(sql, tables_dir)
    assert frame.columns == expected.column_names
    assert_same_rows(
        collect_tuples(frame),
        [tuple(row.values()) for row in _normalize_rows(expected)],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _normalize_rows(table: pa.Table) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error rarely affects row order."""
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
