"""Changes of shape: wide to long, ranges to rows, and filling in the groups that have no rows."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.session import get_task_count

Records = Mapping[str, Mapping[str, Column]]


def stack(label: str, records: Records) -> Column:
    """A generator of one row per record, with the record's name in the column ``label``."""
    return F.inline(_to_struct_array(label, records))


def stack_aggregates(
    rows: DataFrame, by: Sequence[str], label: str, records: Records
) -> DataFrame:
    """One row per group and record of aggregates. The rows are stacked after the aggregation, not before."""
    return (
        rows.groupBy(*by)
        .agg(_to_struct_array(label, records).alias("_records"))
        .select(*by, F.inline("_records"))
    )


def unpivot_finite_values(
    rows: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row ``(*keep, column_name, value)`` per finite value of the columns."""
    values = stack(
        "column_name", {name: {"value": finite_or_null(name)} for name in columns}
    )
    return rows.select(*keep, values).filter(F.col("value").isNotNull())


def evaluate_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that later filters read, instead of each getting its own copy of the expression."""
    return rows.withColumn(name, F.explode_outer(F.array(costly)))


def explode_range(
    rows: DataFrame, name: str, first: Column, last: Column, chunk: int = 16384
) -> DataFrame:
    """One row per whole number from ``first`` through ``last``, and none if ``last`` is the smaller.

    Ranges are dealt out to the tasks in chunks, so a very long one is neither one array nor one task.
    """
    first = first.cast("long")
    last = last.cast("long")
    chunks = rows.filter(first <= last).withColumn(
        "_from", F.explode(F.sequence(first, last, F.lit(chunk)))
    )
    numbers = F.sequence("_from", F.least(F.col("_from") + (chunk - 1), last))
    dealt = chunks.repartition(get_task_count(rows.sparkSession), *chunks.columns)
    return dealt.withColumn(name, F.explode(numbers)).drop("_from")


def fill_missing_groups(
    totals: DataFrame, groups: DataFrame, keys: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """One row per row of ``groups``; where ``totals`` has none, the ``zeros`` are 0 and the rest null."""
    filled = {name: F.coalesce(name, F.lit(0)) for name in zeros}
    return groups.join(totals, list(keys), "left").withColumns(filled)


def _to_struct_array(label: str, records: Records) -> Column:
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *[value.alias(field) for field, value in record.items()]
        )
        for name, record in records.items()
    ]
    return F.array(*structs)
