"""Totals, shares and rankings of the merged crop table, by crop and by crop group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import percentage, sum_or_zero
from tablework.operators.joins import with_lookup
from tablework.operators.ordering import with_running_sums
from tablework.plans.crops.merge import METRICS
from tablework.session import materialize
from tablework.sources.tables import get_lookup_list

# Bin edges for the yield histogram, in kg/ha.
YIELD_EDGES = (0, 1000, 3000, 5000, 10000, 24000)

KILOGRAMS_PER_TONNE = 1000


def with_crop_group(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``crop_group`` by looking up ``item``, dropping unmatched rows."""
    enriched_df = with_lookup(
        df, "crop_group", F.col("item"), get_lookup_list(lookups, "crop_group")
    )
    return enriched_df.dropna(subset=["crop_group"])


def item_ranking(merged: DataFrame) -> DataFrame:
    """Return each crop's total, percentage share and rank per metric."""
    return _rank_totals(
        _unpivot_metrics(merged.groupBy("item").agg(*_metric_sums()), "item"), "item"
    )


def group_shares(merged: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each crop group's total, percentage share and rank per metric, for positive totals only."""
    group_totals_df = (
        with_crop_group(merged.groupBy("item").agg(*_metric_sums()), lookups)
        .groupBy("crop_group")
        .agg(*_metric_sums())
    )
    return _rank_totals(
        _unpivot_metrics(group_totals_df, "crop_group").filter("total > 0"),
        "crop_group",
    )


def group_year_totals(merged: DataFrame, lookups: DataFrame) -> DataFrame:
    """Sum each metric by crop group and year, taking the first non-null unit ordered by district, area and crop."""
    agg_exprs = []
    for metric, sum_expr in zip(METRICS, _metric_sums()):
        unit = F.col(f"unit_{metric}")
        sort_key = F.when(unit.isNotNull(), F.struct("district_id", "area", "item"))
        agg_exprs += [sum_expr, F.min_by(unit, sort_key).alias(f"unit_{metric}")]
    return (
        with_crop_group(merged, lookups)
        .groupBy("crop_group", "crop_year")
        .agg(*agg_exprs)
    )


def group_year_yields(merged: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute yield per crop group and year as total production / total area, since yields are not additive."""
    complete_df = with_crop_group(
        merged.dropna(subset=["area_harvested", "production"]), lookups
    )
    return complete_df.groupBy("crop_group", "crop_year").agg(
        F.sum("area_harvested").alias("hectares"),
        F.sum("production").alias("tonnes"),
        F.try_divide(
            F.sum("production") * KILOGRAMS_PER_TONNE, F.sum("area_harvested")
        ).alias("kg_per_hectare"),
    )


def pivot_heat_map(
    yearly_totals_df: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot :func:`group_year_totals` to one row per metric and group and one column per year, filling nulls with 0.

    If ``years`` is omitted, Spark infers the values and fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    cells_df = _unpivot_metrics(yearly_totals_df, "crop_group", "crop_year")
    return (
        cells_df.groupBy("metric", "crop_group")
        .pivot("crop_year", years)
        .sum("total")
        .fillna(0.0)
    )


def heat_map_shades(yearly_totals_df: DataFrame) -> DataFrame:
    """Normalise each cell to [0, 1] on a log scale between the metric's minimum and maximum positive totals."""
    cells_df = materialize(
        _unpivot_metrics(yearly_totals_df, "crop_group", "crop_year")
    )
    positive_total = F.when(F.col("total") > 0, F.col("total"))
    bounds_df = cells_df.groupBy("metric").agg(
        F.min(positive_total).alias("scale_low"),
        F.max(positive_total).alias("scale_high"),
    )
    shade = F.try_divide(
        F.log(positive_total / F.col("scale_low")),
        F.log(F.col("scale_high") / F.col("scale_low")),
    )
    return cells_df.join(F.broadcast(bounds_df), "metric").withColumn("shade", shade)


def _metric_sums() -> list[Column]:
    return [sum_or_zero(metric).alias(metric) for metric in METRICS]


def _unpivot_metrics(totals_df: DataFrame, *key_cols: str) -> DataFrame:
    return totals_df.unpivot(list(key_cols), list(METRICS), "metric", "total")


def _rank_totals(totals_df: DataFrame, key_col: str) -> DataFrame:
    """Rank totals per metric, comparing at two decimals so floating-point summation order cannot break ties."""
    sort_keys = [F.round("total", 2).desc(), key_col]
    ranked_df = with_running_sums(
        totals_df, {"rows": F.lit(1), "metric": F.col("total")}, sort_keys, ["metric"]
    )
    share = percentage("total", "metric_total").alias("percentage")
    return ranked_df.select(
        "metric",
        key_col,
        "total",
        share,
        F.col("rows_so_far").cast("int").alias("place"),
    )
