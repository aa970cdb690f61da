"""Joins to a table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.session import BROADCAST_THRESHOLD_BYTES, ScratchTable


def with_lookup(
    df: DataFrame, output_column: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Add the ``entry_value`` whose ``entry_key`` equals ``join_key``, or null if there is no match.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small enough and shuffles it otherwise.
    """
    mapping_df = lookup_df.select(
        F.col("entry_key").alias("_key"), F.col("entry_value").alias(output_column)
    )
    return df.join(mapping_df, join_key == F.col("_key"), "left").drop("_key")


def join_per_key(
    df: DataFrame,
    per_key_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a per-key aggregate.

    ``per_key_df`` is materialized, and broadcast if it fits in ``broadcast_bytes``. Otherwise both sides are shuffled
    and adaptive query execution splits skewed partitions, which it could not do if ``per_key_df`` were aggregated in
    the same stage as the join. ``df`` is never broadcast, regardless of Spark's size estimate.
    """
    table = ScratchTable(per_key_df, "per-key")
    return df.join(
        table.rows.hint("broadcast" if table.size() <= broadcast_bytes else "merge"),
        list(join_keys),
    )
