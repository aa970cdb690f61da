"""List and detail views of stored journal entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import has_suffix, truncate_text
from tablework.operators.ordering import with_row_number
from tablework.plans.journal.entries import open_table
from tablework.sources.versions import publish_version

PREVIEW_LENGTH = 100
# Attachment types that a browser can display in the entry listing.
VIEWABLE_SUFFIXES = (".png", ".jpg", ".jpeg", ".gif", ".pdf")


def publish_entry_listing(
    spark: SparkSession, journal_path: str, listing_path: str
) -> DataFrame:
    """Publish all entries as JSON Lines, newest first, with a text preview and any viewable attachment."""
    entries = open_table(spark, journal_path, "entries").read()
    attachment = F.col("file").withField("file_name", F.lower("file.file_name"))
    previews = entries.select(
        "entry_id",
        "created_at",
        truncate_text("text", PREVIEW_LENGTH).alias("preview"),
        F.when(has_suffix("file.file_name", VIEWABLE_SUFFIXES), attachment).alias(
            "file"
        ),
    )
    listing = with_row_number(previews, "list_no", [F.desc("created_at"), "entry_id"])
    with publish_version(spark, listing_path) as output_dir:
        listing.write.option("timeZone", "UTC").json(output_dir, ignoreNullFields=True)
    return listing.select(
        "entry_id",
        "list_no",
        "created_at",
        "preview",
        "file.file_name",
        "file.content_type",
        "file.object_key",
    )


def get_entry_details(wanted: DataFrame, journal_path: str) -> DataFrame:
    """Look up the full entry and attachment metadata for each ``entry_id``; ``found`` is false for unknown IDs."""
    spark = wanted.sparkSession
    entry_ids = wanted.select("entry_id").distinct()
    entries = open_table(spark, journal_path, "entries").read(
        lambda df: df.join(entry_ids, "entry_id", "semi")
    )
    attachments = open_table(spark, journal_path, "attachments").read()
    entry_attachments = entries.select(
        "entry_id", "file.file_name", "file.object_key"
    ).join(attachments, "object_key")
    return (
        entry_ids.join(entries, "entry_id", "left")
        .join(entry_attachments, "entry_id", "left")
        .select(
            "entry_id",
            F.col("text").isNotNull().alias("found"),
            "text",
            "created_at",
            "file_name",
            "object_key",
            "content_type",
            F.col("size").alias("file_size"),
        )
    )
