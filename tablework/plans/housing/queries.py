"""Housing queries over a directory containing the ``house_listings`` and ``lookup_entries`` tables."""

from pyspark.sql import DataFrame, SparkSession
from tablework.operators import histograms, profiling
from tablework.operators.encoding import encode_ordinal
from tablework.plans.housing import prices
from tablework.plans.housing.sites import assign_nearest_site
from tablework.sources.tables import load_table, get_lookup_list

CURVE_POINTS = 200


def one_hot_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build feature vectors for the complete listings."""
    return prices.build_feature_vectors(_load_listings(spark, tables))


def tree_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict prices with a decision tree regressor."""
    return prices.predict_by_tree(_load_listings(spark, tables))


def boosted_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict prices with gradient-boosted trees."""
    return prices.predict_by_boosting(_load_listings(spark, tables))


def knn_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each test listing's price from its five nearest neighbours."""
    return prices.predict_by_neighbours(_load_listings(spark, tables))


def category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute value counts for the categorical columns."""
    return profiling.category_counts(
        _load_listings(spark, tables), prices.CATEGORICAL, "listing_count"
    )


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the missing and distinct values in each column."""
    return profiling.profile_columns(_load_listings(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of price and the numeric features."""
    return profiling.correlation_matrix(
        _load_listings(spark, tables), ("price", *prices.NUMERIC)
    )


def ordered_category_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Ordinal-encode the furnishing status."""
    code = encode_ordinal("furnishingstatus", prices.FURNISHING_ORDER)
    return _load_listings(spark, tables).select(
        "listing_id", "furnishingstatus", code.alias("status_code")
    )


def density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kernel density estimates for price and the numeric features."""
    return histograms.estimate_kernel_density(
        _load_listings(spark, tables), ("price", *prices.NUMERIC), CURVE_POINTS
    )


def nearest_site(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest site for each listing."""
    sites = get_lookup_list(
        load_table(spark, tables, "lookup_entries"), "site"
    ).withColumnRenamed("entry_key", "site")
    return assign_nearest_site(_load_listings(spark, tables), sites)


def _load_listings(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "house_listings")
