"""Merge the harvested area, production and yield exports into one wide crop table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.operators.reshaping import stack, fill_missing_groups
from tablework.sources.csv_files import read_csv
from tablework.sources.tables import create_local_dataframe
from tablework.sources.versions import publish_parquet

METRICS = ("area_harvested", "production", "yield")
KEY = ("district_id", "area", "item", "crop_year")
EXPORT_SCHEMA = "district_id bigint, area string, item string, crop_year int, amount double, unit string"


def union_exports(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exports, adding a ``metric`` column that identifies each row's source."""
    labelled_dfs = [
        export_df.withColumn("metric", F.lit(metric))
        for metric, export_df in exports.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def merge_exports(stacked: DataFrame) -> DataFrame:
    """Pivot to one row per key with each metric's amount and unit, dropping keys with no finite amount.

    This implements a full outer join of the three exports as one aggregation, which needs a single shuffle
    and also deduplicates rows.
    """
    agg_exprs = []
    for metric in METRICS:
        matches_metric = F.col("metric") == metric
        agg_exprs.append(
            F.max(F.when(matches_metric, finite_or_null("amount"))).alias(metric)
        )
        agg_exprs.append(
            F.max(F.when(matches_metric, F.col("unit"))).alias(f"unit_{metric}")
        )
    known_metrics_df = stacked.filter(F.col("metric").isin(*METRICS))
    return (
        known_metrics_df.groupBy(*KEY)
        .agg(*agg_exprs)
        .dropna(how="all", subset=list(METRICS))
    )


def merge_export_files(
    spark: SparkSession,
    area_csv: str,
    production_csv: str,
    yield_csv: str,
    merged_path: str,
    multiline: bool = False,
) -> DataFrame:
    """Merge the three CSV exports and publish the wide table."""
    paths = dict(zip(METRICS, (area_csv, production_csv, yield_csv)))
    exports = {
        metric: read_csv(spark, path, EXPORT_SCHEMA, multiline)
        for metric, path in paths.items()
    }
    return publish_parquet(merge_exports(union_exports(exports)), merged_path)


def profile_metrics(merged: DataFrame) -> DataFrame:
    """Profile each metric: row and non-null counts, distinct crop and area counts, year range and units."""
    stack_expr = stack(
        "metric",
        {
            name: {"amount": F.col(name), "unit": F.col(f"unit_{name}")}
            for name in METRICS
        },
    )
    item, area, year = (
        F.when(F.col("amount").isNotNull(), F.col(name))
        for name in ("item", "area", "crop_year")
    )
    count_exprs = {
        "merged_rows": F.count("*"),
        "value_count": F.count("amount"),
        "item_count": F.count_distinct(item),
        "area_count": F.count_distinct(area),
    }
    stats_df = (
        merged.select("item", "area", "crop_year", stack_expr)
        .groupBy("metric")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sort_array(F.collect_set("unit")).alias("units"),
        )
    )
    metrics_df = create_local_dataframe(
        merged.sparkSession, zip(METRICS), "metric string"
    )
    profile_df = fill_missing_groups(
        stats_df, metrics_df, ["metric"], list(count_exprs)
    )
    return profile_df.withColumn("units", F.coalesce("units", F.array()))
