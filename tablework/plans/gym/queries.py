"""Member queries over a folder containing the ``gym_members`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators import histograms, profiling, sampling
from tablework.operators.distributions import compute_box_plot_stats
from tablework.operators.encoding import LabelEncoder
from tablework.operators.reshaping import unpivot_finite_values
from tablework.plans.gym import members, reports
from tablework.plans.gym.members import (
    ATTRIBUTES,
    CATEGORICAL,
    HISTOGRAM_BINS,
    NUMERIC,
    SEED,
)
from tablework.session import scratch_folder, repartition_small_scan
from tablework.sources.tables import load_table

SAMPLE_SIZE = 100
CURVE_POINTS = 200


def load_members(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw member records."""
    return load_table(spark, tables, "gym_members")


def descriptive_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each attribute."""
    return reports.publish_statistics(
        load_members(spark, tables), scratch_folder(spark, "member-statistics")
    )


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations between all attributes."""
    members_df = load_members(spark, tables)
    return profiling.correlation_matrix(
        LabelEncoder.fit(members_df, CATEGORICAL).apply(
            repartition_small_scan(members_df)
        ),
        ATTRIBUTES,
    )


def category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count members by gender and by workout type."""
    return profiling.category_counts(
        load_members(spark, tables), CATEGORICAL, "member_count"
    )


def feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute equal-width histograms of the numeric attributes."""
    members_df = load_members(spark, tables)
    return histograms.compute_equal_width_histograms(
        members_df, histograms.fit_equal_width_bins(members_df, NUMERIC, HISTOGRAM_BINS)
    )


def density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kernel density estimates of the numeric attributes to overlay on their histograms."""
    return histograms.estimate_kernel_density(
        load_members(spark, tables), NUMERIC, CURVE_POINTS
    )


def pair_grid_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 2D histogram for each pair of numeric attributes."""
    members_df = load_members(spark, tables)
    return histograms.compute_pairwise_histograms(
        repartition_small_scan(members_df),
        histograms.fit_equal_width_bins(members_df, NUMERIC, HISTOGRAM_BINS),
        "member_count",
    )


def box_plot_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics for each numeric attribute by workout type."""
    values = unpivot_finite_values(
        load_members(spark, tables), NUMERIC, keep=["workout_type"]
    )
    return compute_box_plot_stats(values, ["workout_type", "column_name"])


def random_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample members uniformly and add a jitter column for strip plots."""
    plot_df = load_members(spark, tables).select(
        "member_id", "workout_type", "calories_burned"
    )
    sample_df = sampling.sample_rows(plot_df, ["member_id"], SAMPLE_SIZE, SEED)
    return sample_df.withColumn("jitter", sampling.jitter(["member_id"], SEED))


def split_and_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly assign each member to a dataset split and a cross-validation fold."""
    return load_members(spark, tables).select(
        "member_id",
        sampling.random_split(["member_id"], SEED).alias("split"),
        sampling.random_fold(["member_id"], SEED).alias("fold"),
    )


def preprocess(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing values, cap outliers and label-encode categorical columns in the member records."""
    return members.preprocess(load_members(spark, tables))
