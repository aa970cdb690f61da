"""Ranking, row numbering and running sums without moving a whole table or group into a single task.

A standard window sends each group to one task. These operators range-partition the rows instead, so a skewed
group can span multiple partitions, each adjusted by an offset computed from the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from functools import cache, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import materialize

Order = Sequence[Column | str]

_SLICE = "_slice"
_POSITION = "_position"


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their one-based rank in ``rank_col``.

    Spark applies limits of up to 1,000 before the shuffle, so a hot key shuffles only ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_per_key(rows, keys, order_by, 1, _POSITION).drop(_POSITION)


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order_by: Order,
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers in the given order, per ``by`` group or across the whole table.

    Rows with equal sort keys land in the same partition, so ``order_by`` should end with a unique tiebreaker.
    """
    keys = [*by, *order_by]
    partitioned = materialize(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*by, _SLICE).agg(
        F.count("*").alias("_rows"), F.min(_POSITION).alias("_first")
    )
    if by:
        preceding_count = F.sum("_rows").over(
            Window.partitionBy(*by).orderBy(_SLICE)
        ) - F.col("_rows")
        offsets = partition_stats.select(
            *by, _SLICE, (preceding_count - F.col("_first")).alias("_shift")
        )
        with_offsets = _join_slice_offsets(partitioned, offsets, by)
    else:
        with_offsets = partitioned.withColumn("_shift", _slice_offset(partition_stats))
    return with_offsets.select(
        *rows.columns, (F.col(_POSITION) + F.col("_shift") + start).alias(output_col)
    )


def with_running_sums(
    rows: DataFrame, amounts: Mapping[str, Column], order_by: Order, by: Sequence[str]
) -> DataFrame:
    """Add the running sum ``NAME_so_far`` and the group total ``NAME_total`` for each named amount."""
    amount_cols = {f"_{name}": amount for name, amount in amounts.items()}
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by).withColumns(
            {_SLICE: F.spark_partition_id(), **amount_cols}
        )
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, _SLICE)
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .select(
            *by,
            _SLICE,
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ],
            *[
                F.sum(f"_{name}").over(total_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (
            F.sum(f"_{name}").over(running_window)
            + F.coalesce(f"_{name}_before", F.lit(0))
        ).alias(f"{name}_so_far")
        for name in amounts
    ]
    totals = [f"{name}_total" for name in amounts]
    return _join_slice_offsets(partitioned, offsets, by).select(
        *rows.columns, *running_sums, *totals
    )


def sort_order(ascending: Mapping[str, bool], backwards: bool = False) -> list[Column]:
    """Build sort expressions with nulls last, or the exact reverse order if ``backwards`` is set."""
    sort_asc, sort_desc = (
        (F.desc_nulls_first, F.asc_nulls_first)
        if backwards
        else (F.asc_nulls_last, F.desc_nulls_last)
    )
    return [
        sort_asc(name) if is_ascending else sort_desc(name)
        for name, is_ascending in ascending.items()
    ]


def take_slices(
    rows: DataFrame,
    ascending: Mapping[str, bool],
    slices: Mapping[str, slice],
    top_k_threshold: int = 10_000,
) -> DataFrame:
    """Return named Python-style slices of a :func:`sort_order`, with ``slice_name`` and a zero-based ``row_no``.

    Slices within ``top_k_threshold`` rows of either end use a top-k query. Only the others require a full sort.
    """
    order = sort_order(ascending)
    row_count = rows.count()
    number_all_rows = cache(lambda: with_row_number(rows, "row_no", order, start=0))

    def take_slice(name: str, bounds: slice) -> DataFrame:
        start, stop, step = bounds.indices(row_count)
        if step != 1:
            raise ValueError(
                f"Slice {name!r} has a step; only runs of consecutive rows can be taken."
            )
        row_idx = F.row_number().over(Window.orderBy(*order)).cast("long") - 1
        if stop <= top_k_threshold:
            numbered = rows.orderBy(*order).limit(stop).withColumn("row_no", row_idx)
        elif row_count - start <= top_k_threshold:
            last_rows = rows.orderBy(*sort_order(ascending, backwards=True)).limit(
                row_count - start
            )
            numbered = last_rows.withColumn("row_no", row_idx + start)
        else:
            numbered = number_all_rows()
        slice_rows = numbered.filter(F.col("row_no").between(start, stop - 1))
        return slice_rows.select(
            F.lit(name).alias("slice_name"), "row_no", *rows.columns
        )

    return reduce(
        DataFrame.union, [take_slice(name, bounds) for name, bounds in slices.items()]
    )


def _slice_offset(partition_stats: DataFrame) -> Column:
    """Look up each partition's row number offset in a literal array.

    Without grouping there is only one stats row per partition, which is few enough to collect and inline.
    """
    stats_rows = sorted(partition_stats.collect())
    offsets = [0] * (stats_rows[-1][_SLICE] + 1 if stats_rows else 1)
    for stats, cumulative_count in zip(
        stats_rows, accumulate(stats["_rows"] for stats in stats_rows)
    ):
        offsets[stats[_SLICE]] = cumulative_count - stats["_rows"] - stats["_first"]
    return F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(_SLICE)]


def _join_slice_offsets(
    partitioned: DataFrame, offsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join the offsets on group and partition id, using a struct as a null-safe join key.

    Every row has a match. The left join only prevents Spark from broadcasting ``partitioned``.
    """
    join_key = F.struct(*by, _SLICE)
    return partitioned.withColumn("_piece", join_key).join(
        offsets.withColumn("_piece", join_key).drop(*by, _SLICE), "_piece", "left"
    )
