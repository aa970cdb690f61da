"""Data profiling and summary statistics reports for member datasets."""

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.encoding import encode_labels
from tablework.operators.profiling import profile_columns, describe
from tablework.plans.gym.members import ATTRIBUTES, CATEGORICAL
from tablework.sources.csv_files import (
    normalize_column_names,
    publish_report,
    read_untyped_csv,
)


def profile_csv(
    spark: SparkSession, csv_path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files without a schema, normalize their column names and profile every column."""
    return profile_columns(
        normalize_column_names(read_untyped_csv(spark, csv_path, multiline=multiline))
    )


def publish_statistics(members: DataFrame, csv_path: str) -> DataFrame:
    """Publish descriptive statistics for all attributes as CSV, label-encoding categorical columns first."""
    return publish_report(
        describe(encode_labels(members, CATEGORICAL), ATTRIBUTES),
        csv_path,
        "column_name",
    )
