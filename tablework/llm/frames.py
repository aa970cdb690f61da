"""DataFrame helpers shared by the corpus operators: materialization, row keys and batch-computed columns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablework.llm.arrays import BATCH_BYTES, size_bounded_slices
from tablework.session import ScratchTable

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Intermediate steps process a few megabytes at a time, so larger batches would only waste off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

Materializer = Callable[[DataFrame, str], DataFrame]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and let Spark clean up its upstream shuffle files."""
    return _write_scratch_table(rows, label, _SHUFFLE_CLEANUP_CONF).rows


@contextmanager
def intermediate_tables() -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def materialize_temporary(rows: DataFrame, label: str) -> DataFrame:
            table = _write_scratch_table(
                rows, label, _SHUFFLE_CLEANUP_CONF | _SMALL_BATCH_CONF
            )
            stack.callback(table.release)
            return table.rows

        yield materialize_temporary


def _write_scratch_table(
    rows: DataFrame, label: str, conf_overrides: dict[str, str]
) -> ScratchTable:
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return ScratchTable(rows, label)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it no longer collides with an existing column name."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, overwriting existing columns with the same names."""
    tmp_col = unique_column_name(rows, "packed")
    return (
        rows.withColumn(tmp_col, struct)
        .withColumns({name: F.col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def with_batch_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    batch_fn: Callable,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``batch_fn``, which maps the input Arrow arrays to one array per column.

    The first input must be a text column. To bound memory, each call receives about ``batch_bytes`` of text, without
    splitting individual values. The other columns of ``rows`` never leave the JVM.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in size_bounded_slices(batch.field(0), batch_bytes):
                results = batch_fn(*batch[batch_slice].flatten())
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF non-deterministic so that filtering on its output does not evaluate it twice.
    return with_struct_fields(
        rows, process_batches.asNondeterministic()(F.struct(*inputs)), result_type.names
    )
