"""Read and write CSV files with a header, in the RFC 4180 dialect used by spreadsheets and pandas."""

from pyspark.sql import DataFrame, SparkSession

from tablework.sources.versions import publish_version

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# Use a Unicode noncharacter, not expected in text, as the null marker to distinguish quoted empty strings from empty fields.
READ_OPTIONS = {**_DIALECT, "mode": "PERMISSIVE", "nullValue": "\ufdd0"}

# In column names, replace spaces and slashes with underscores and remove parentheses.
_COLUMN_NAME_TRANSLATION = str.maketrans(" /", "__", "()")


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema. Malformed fields become null and extra fields are dropped.

    ``multiline`` allows line breaks inside quoted fields, but makes the files non-splittable.
    """
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema=schema, multiLine=multiline
    )


def read_untyped_csv(
    spark: SparkSession, path: str, infer: bool = True, multiline: bool = False
) -> DataFrame:
    """Read CSV without a schema, inferring types from all rows or keeping strings. Empty fields become null."""
    return spark.read.options(**_DIALECT).csv(
        path, inferSchema=infer, multiLine=multiline
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize column names, e.g. ``weight (kg)`` to ``weight_kg``."""
    return df.toDF(*[name.translate(_COLUMN_NAME_TRANSLATION) for name in df.columns])


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files to a new directory."""
    df.write.options(**_DIALECT).csv(folder)


def publish_csv(df: DataFrame, root: str) -> str:
    """Publish ``df`` as the next version of ``root`` and return that version's directory."""
    with publish_version(df.sparkSession, root) as folder:
        write_csv(df, folder)
    return folder


def publish_report(df: DataFrame, root: str, order_by: str) -> DataFrame:
    """Publish a small summary as a single sorted CSV file and read it back."""
    folder = publish_csv(df.repartition(1).sortWithinPartitions(order_by), root)
    return read_csv(df.sparkSession, folder, df.schema.toDDL())
