"""Resolve the exports' raw area values to country codes and aggregate totals for the world map."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.text import strip
from tablework.operators.joins import with_lookup
from tablework.plans.crops.merge import METRICS, merge_exports
from tablework.session import materialize
from tablework.sources.csv_files import publish_csv
from tablework.sources.tables import get_lookup_list

log = logging.getLogger(__name__)

_CODE_DIGITS = 3


def resolve_areas(stacked: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the country code, resolution method and row count for each distinct area.

    Numeric values are looked up by code and other values by name, falling back to a manual override only
    if there is no match. Rows are aggregated by area first, so each distinct value is resolved once.
    """
    trimmed_area = strip("area")
    is_numeric = trimmed_area.rlike(r"^[0-9]+\z")
    padded_code = F.lpad(
        trimmed_area, F.greatest(F.length(trimmed_area), F.lit(_CODE_DIGITS)), "0"
    )
    lookup_rules = {
        "code": ("country_code", F.when(is_numeric, padded_code)),
        "name": ("country_name", F.when(~is_numeric, F.lower(trimmed_area))),
        "override": ("area_override", F.col("area")),
    }
    areas_df = stacked.groupBy("area").agg(F.count("*").alias("row_count"))
    for method, (list_name, join_key) in lookup_rules.items():
        areas_df = with_lookup(
            areas_df, method, join_key, get_lookup_list(lookups, list_name)
        )
    matched_methods = [
        F.when(F.col(method).isNotNull(), method) for method in lookup_rules
    ]
    return areas_df.select(
        "area",
        F.coalesce(*lookup_rules).alias("iso_code"),
        F.coalesce(*matched_methods, F.lit("unmapped")).alias("resolved_by"),
        "row_count",
    )


def country_year_totals(
    stacked: DataFrame, lookups: DataFrame, unmapped_path: str
) -> DataFrame:
    """Sum each metric by area and year for the map. Unmapped areas are excluded and written to a CSV report."""
    areas_df = materialize(resolve_areas(stacked, lookups))
    unmapped_df = areas_df.filter(F.col("iso_code").isNull()).select(
        "area", "row_count"
    )
    log.info(
        "%d areas have no country code; see %s.",
        unmapped_df.count(),
        publish_csv(unmapped_df, unmapped_path),
    )
    return (
        merge_exports(stacked)
        .unpivot(["area", "crop_year"], list(METRICS), "metric", "amount")
        .dropna(subset=["amount"])
        .groupBy("metric", "area", "crop_year")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("value_count"))
        .join(areas_df.dropna(subset=["iso_code"]), "area")
        .select("metric", "area", "crop_year", "iso_code", "total", "value_count")
    )
