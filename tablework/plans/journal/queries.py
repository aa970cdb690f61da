"""Journal queries over a directory containing the ``journal_requests`` table."""

from pyspark.sql import DataFrame, SparkSession

from tablework.plans.journal import views
from tablework.session import scratch_folder
from tablework.sources.tables import load_table


def _load_requests(spark: SparkSession, tables: str) -> DataFrame:
    return load_table(spark, tables, "journal_requests")
