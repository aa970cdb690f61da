"""Decode all images once into a table keyed by a contiguous image number."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.png import MAX_PIXELS
from tablework.operators.images import decode_images
from tablework.operators.ordering import first_per_key, with_row_number
from tablework.plans.xray.layout import filter_source_images
from tablework.sources.file_stores import FileStore
from tablework.sources.filesystem import HadoopPath
from tablework.sources.versions import publish_version, require_version

log = logging.getLogger(__name__)

IMAGES_PER_SHARD = 256


def assign_image_numbers(store: FileStore) -> DataFrame:
    """Deduplicate images by file name, keeping the folder that sorts last, and number them from 0 in name order."""
    unique_images = first_per_key(
        filter_source_images(store.paths()), ["file_name"], [F.desc("folder")]
    )
    return with_row_number(
        unique_images.drop("folder"), "image_no", ["file_name"], start=0
    )


def build_pixel_store(
    store: FileStore, pixel_store_path: str, most_pixels: int = MAX_PIXELS
) -> DataFrame:
    """Publish the RGB pixels of all images, keyed by ``image_no``. Images that fail to decode keep their number.

    Consecutive image numbers are stored together, so lookups can skip most pages using Parquet statistics.
    Also writes ``metadata.json`` and a JSON Lines ``index`` from file name to image number next to ``pixels``.
    """
    image_numbers = assign_image_numbers(store)
    spark = image_numbers.sparkSession
    shards = store.with_bytes(
        image_numbers, deal_by=F.floor(F.col("image_no") / IMAGES_PER_SHARD)
    )
    with publish_version(spark, pixel_store_path) as folder:
        decode_images(shards, None, most_pixels).sortWithinPartitions(
            "image_no"
        ).write.parquet(f"{folder}/pixels")
        image_numbers.select("file_name", "image_no").write.json(f"{folder}/index")
        pixels_df = spark.read.parquet(f"{folder}/pixels")
        image_count, failed_count, too_large_count = pixels_df.agg(
            F.count("*"),
            F.count_if(F.col("failure") == "failed"),
            F.count_if(F.col("failure") == "too_large"),
        ).first()
        metadata = {
            "image_count": image_count,
            "failed_count": failed_count,
            "too_large_count": too_large_count,
            "dtype": "uint8",
            "channels": "RGB",
            "index": "index",
        }
        HadoopPath(spark, f"{folder}/metadata.json").write_json(metadata)
    log.info(
        "Stored %d images, of which %d are broken and %d too large to decode.",
        image_count,
        failed_count,
        too_large_count,
    )
    return pixels_df.select(
        "file_name", "image_no", "file_path", "width", "height", "pixel_sum"
    )


def read_pixel_store(spark: SparkSession, pixel_store_path: str) -> DataFrame:
    """Read the stored images and their ``pixels``. Filter on ``image_no`` to look up specific images."""
    return spark.read.parquet(
        f"{require_version(spark, pixel_store_path, 'pixel store')}/pixels"
    )
