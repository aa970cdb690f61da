"""Crop queries over a directory containing the ``crop_stats`` and ``lookup_entries`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.histograms import compute_weighted_histogram
from tablework.plans.crops import countries, merge, totals
from tablework.session import materialize, scratch_folder
from tablework.sources.tables import load_table


def merge_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coverage and units of each metric in the merged table."""
    return merge.profile_metrics(_load_merged_exports(spark, tables))


def item_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all crops by each metric."""
    return totals.item_ranking(_load_merged_exports(spark, tables))


def group_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the crop groups by each metric."""
    return totals.group_shares(
        _load_merged_exports(spark, tables), _load_lookups(spark, tables)
    )


def group_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return yearly totals and units per crop group."""
    return totals.group_year_totals(
        _load_merged_exports(spark, tables), _load_lookups(spark, tables)
    )


def group_year_yields(spark: SparkSession, tables: str) -> DataFrame:
    """Return the yield (production divided by harvested area) per crop group and year."""
    return totals.group_year_yields(
        _load_merged_exports(spark, tables), _load_lookups(spark, tables)
    )


def group_heat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the yearly crop group totals to one column per year."""
    return totals.pivot_heat_map(materialize(group_year_totals(spark, tables)))


def group_heat_map_shades(spark: SparkSession, tables: str) -> DataFrame:
    """Map the yearly crop group totals to a logarithmic colour scale for each metric."""
    return totals.heat_map_shades(group_year_totals(spark, tables))


def area_code_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each distinct area to a country code, or flag it as unmapped."""
    return countries.resolve_areas(
        load_table(spark, tables, "crop_stats"), _load_lookups(spark, tables)
    )


def country_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return each metric's total per mapped area and year."""
    crop_stats_df = load_table(spark, tables, "crop_stats")
    return countries.country_year_totals(
        crop_stats_df,
        _load_lookups(spark, tables),
        scratch_folder(spark, "unmapped-areas"),
    )


def yield_weighted_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Return a histogram of yield weighted by harvested area."""
    return compute_weighted_histogram(
        _load_merged_exports(spark, tables),
        "yield",
        "area_harvested",
        totals.YIELD_EDGES,
    )


def _load_merged_exports(spark: SparkSession, tables: str) -> DataFrame:
    return merge.merge_exports(load_table(spark, tables, "crop_stats"))


def _load_lookups(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "lookup_entries")
