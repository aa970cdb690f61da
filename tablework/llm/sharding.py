"""Split a corpus into equally sized, stratified shards using only DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import seeded_uniform
from tablework.llm.frames import unique_column_name
from tablework.operators.joins import join_per_key
from tablework.operators.ordering import with_row_number
from tablework.sources.versions import publish_version


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns using proportional stratified interleaving.

    Rows are ranked in seeded random order within each stratum. Row ``r`` of ``n`` gets the fractional rank
    ``(r + phase) / n``, where the phase is drawn per stratum so that small strata do not cluster together. The table
    is sorted by that rank and split into shards whose row counts differ by at most one. Each stratum is then
    represented proportionally in every shard and every contiguous range of slots. Both sorts are range-partitioned, so
    a large stratum is spread across many tasks. Both shuffle every column, so drop unneeded columns first.

    Nulls form their own stratum. Rows with a null or duplicate id are ordered by a content hash, and duplicate rows
    each get a slot. With fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    hashed = df.select(
        F.struct("*").alias("row"),
        F.array(stratum_column).alias("stratum"),
        F.xxhash64(F.lit(seed), id_column).alias("draw"),
        F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))).alias("content"),
    )
    ranked = with_row_number(
        hashed, "rank", ["draw", "content"], by=["stratum"], start=0
    )
    with_counts = join_per_key(ranked, hashed.groupBy("stratum").count(), ["stratum"])
    fractional_rank = (
        F.col("rank") + seeded_uniform(seed, "phase", "stratum")
    ) / F.col("count")
    interleaved = with_counts.select(
        "row", "stratum", fractional_rank.alias("fraction")
    )
    indexed = with_row_number(interleaved, "place", ["fraction", "stratum"], start=0)

    total_rows = F.lit(max(indexed.count(), 1)).cast("long")
    index_column = unique_column_name(df, "place")
    shard = F.call_function("div", F.col(index_column) * num_shards, total_rows)
    shard_start = F.call_function(
        "div", shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    unpacked = indexed.select("row.*", F.col("place").alias(index_column))
    return unpacked.withColumns(
        {"shard": shard.cast("int"), "slot": F.col(index_column) - shard_start}
    ).drop(index_column)


def write_shards(df: DataFrame, root: str) -> str:
    """Publish ``shard=N`` partitions and return the output path. A shard's files, read by name, are in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with publish_version(df.sparkSession, root) as output_path:
        sorted_df.write.partitionBy("shard").parquet(output_path)
    return output_path
