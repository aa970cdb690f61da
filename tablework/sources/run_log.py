"""A CSV log with one row per training run, shared by several models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.sources.csv_files import publish_csv, read_untyped_csv
from tablework.sources.versions import get_latest_version, require_version


def log_runs(runs: DataFrame, root: str, replace_by: str | None = None) -> None:
    """Append runs to the log, creating it if needed and merging schemas if the columns differ.

    If ``replace_by`` is set, upsert on that column: new rows replace existing rows with the same key.
    """
    spark = runs.sparkSession
    log_df = runs.select([F.col(name).cast("string") for name in runs.columns])
    folder = get_latest_version(spark, root)
    if folder is not None:
        existing_df = read_untyped_csv(spark, folder, infer=False)
        if replace_by in existing_df.columns:
            existing_df = existing_df.join(
                log_df, existing_df[replace_by] == log_df[replace_by], "left_anti"
            )
        log_df = existing_df.unionByName(log_df, allowMissingColumns=True)
    publish_csv(log_df.coalesce(1), root)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Return all logged runs, oldest first."""
    return read_untyped_csv(spark, require_version(spark, root, "run log"))
