"""Exploratory queries over a folder containing the ``gym_members`` and ``house_listings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from tablework.sources.tables import load_table
