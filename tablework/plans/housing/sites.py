"""Nearest-site (Voronoi cell) assignment for listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.numbers import finite_or_null
from tablework.operators.joins import join_per_key
from tablework.operators.neighbours.search import find_nearest_neighbours
from tablework.session import materialize


def assign_nearest_site(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site``, its distance and its listing count for each listing with valid coordinates.

    Both inputs must have ``x`` and ``y`` map coordinates. Distance ties are broken by ascending site name.
    """
    site_points = _filter_valid_coordinates(sites).select(
        F.col("site").alias("id"), F.lit(0).alias("label"), "vector"
    )
    nearest_sites = find_nearest_neighbours(
        _filter_valid_coordinates(listings).select("listing_id", "vector"),
        site_points,
        k=1,
        tie_tolerance=0.0,
    )
    assignments = materialize(
        nearest_sites.select(
            "listing_id",
            F.inline(F.arrays_zip("ids", "distances")).alias("site", "distance"),
        )
    )
    site_counts = assignments.groupBy("site").agg(F.count("*").alias("site_listings"))
    return join_per_key(assignments, site_counts, ["site"]).select(
        "listing_id", "site", "distance", "site_listings"
    )


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(
        finite_or_null("x").isNotNull() & finite_or_null("y").isNotNull()
    ).withColumn("vector", F.array("x", "y"))
